-- Text and sentiment of the experience channel for every current response.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT response_id, region, text_experience AS text, sent_experience AS sentiment FROM cur
