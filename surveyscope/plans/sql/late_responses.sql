-- Current responses saved more than 48 hours after completion.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT response_id, mode, submitted_at, updated_at,
       date_diff('microsecond', submitted_at, updated_at) / 3600000000.0 AS delay_hours
FROM cur WHERE date_diff('microsecond', submitted_at, updated_at) > 48 * 3600000000
