-- Regional question means against the all-regions mean.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
num AS (
    UNPIVOT (SELECT response_id, COLUMNS('^q_') FROM cur)
    ON COLUMNS('^q_') INTO NAME question VALUE value
),
lik AS (
    UNPIVOT (SELECT response_id, COLUMNS('^likert_') FROM cur)
    ON COLUMNS('^likert_') INTO NAME question VALUE label
),
answers AS (
    SELECT response_id, question, value::DOUBLE AS value FROM num
    WHERE question IN (SELECT question FROM theme_questions WHERE scale = 'numeric')
    UNION ALL
    SELECT response_id, question, l.score::DOUBLE AS value
    FROM lik JOIN likert_scale l ON lik.label = l.answer_label
    WHERE question IN (SELECT question FROM theme_questions WHERE scale = 'likert')
),
stats AS (
    SELECT CASE WHEN grouping(cur.region) = 1 THEN NULL ELSE cur.region END AS region,
           a.question, count(a.value) AS n, avg(a.value) AS m, max(a.value) AS x
    FROM answers a JOIN cur USING (response_id)
    GROUP BY GROUPING SETS ((cur.region, a.question), (a.question))
    HAVING grouping(cur.region) = 1 OR cur.region IS NOT NULL
),
valid AS (SELECT * FROM stats WHERE n > 0 AND x <= 10)
SELECT r.region, r.question, r.m AS region_mean, a.m AS all_mean, r.m - a.m AS gap
FROM valid r JOIN valid a ON a.question = r.question AND a.region IS NULL
WHERE r.region IS NOT NULL
