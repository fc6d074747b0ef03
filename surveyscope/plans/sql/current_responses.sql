-- Current version of every response with version and row counts.
WITH counts AS (
    SELECT response_id, count(DISTINCT updated_at)::INTEGER AS n_versions, count(*)::INTEGER AS n_rows
    FROM survey_responses GROUP BY response_id
),
cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT cur.*, counts.n_versions, counts.n_rows FROM cur JOIN counts USING (response_id)
