-- Current responses of the region DR Paris Centre.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT * FROM cur WHERE region = 'DR Paris Centre'
