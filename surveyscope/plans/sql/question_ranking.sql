-- Each theme's valid questions ranked worst first per region slice.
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
valid AS (SELECT * FROM stats WHERE n > 0 AND x <= 10),
tq AS (SELECT DISTINCT theme, question, question_order FROM theme_questions)
SELECT region, theme, question, rank::INTEGER AS rank,
       CASE WHEN length(question) > 45 THEN substr(question, 1, 45) || '...' ELSE question END AS question_label,
       mean, n::BIGINT AS n_answers, CASE WHEN mean IS NULL THEN 'unmeasured' WHEN mean >= 8.5 THEN 'high' WHEN mean >= 7 THEN 'medium' ELSE 'low' END AS band
FROM (
    SELECT v.region, tq.theme, v.question, round_even(v.m * 10, 0) / 10 AS mean, v.n,
           row_number() OVER (PARTITION BY v.region, tq.theme ORDER BY round_even(v.m * 10, 0) / 10, tq.question_order) AS rank
    FROM valid v JOIN tq ON tq.question = v.question
)
