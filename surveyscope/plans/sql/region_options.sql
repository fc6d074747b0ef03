-- Distinct non-null regions numbered in code-point order.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT region, row_number() OVER (ORDER BY region)::INTEGER AS position
FROM (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL)
