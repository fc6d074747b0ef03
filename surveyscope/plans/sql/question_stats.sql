-- Valid questions per region slice: answer count, unrounded and rounded mean.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
num AS (
    UNPIVOT (SELECT response_id, region, COLUMNS('^q_') FROM cur)
    ON COLUMNS('^q_') INTO NAME question VALUE value
),
lik AS (
    UNPIVOT (SELECT response_id, region, COLUMNS('^likert_') FROM cur)
    ON COLUMNS('^likert_') INTO NAME question VALUE label
),
answers AS (
    SELECT response_id, region, question, value::DOUBLE AS value FROM num
    WHERE question IN (SELECT question FROM theme_questions WHERE scale = 'numeric')
    UNION ALL
    SELECT response_id, region, question, l.score::DOUBLE AS value
    FROM lik JOIN likert_scale l ON lik.label = l.answer_label
    WHERE question IN (SELECT question FROM theme_questions WHERE scale = 'likert')
),
stats AS (
    SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region,
           question, count(value) AS n, avg(value) AS m, max(value) AS x
    FROM answers
    GROUP BY GROUPING SETS ((region, question), (question))
    HAVING grouping(region) = 1 OR region IS NOT NULL
)
SELECT region, question, n::BIGINT AS n_answers, m AS mean_raw,
       round_even(m * 10, 0) / 10 AS mean
FROM stats
WHERE n > 0 AND x <= 10
