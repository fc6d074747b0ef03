-- Named regions ranked on every theme by score.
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
slices AS (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL UNION ALL SELECT NULL),
themes AS (SELECT theme FROM theme_keywords UNION SELECT theme FROM theme_questions),
tq AS (SELECT DISTINCT theme, question, question_order FROM theme_questions),
scores AS (
    SELECT v.region, tq.theme, count(*) AS nq, sum(v.m ORDER BY tq.question_order) AS s
    FROM valid v JOIN tq ON tq.question = v.question
    GROUP BY v.region, tq.theme
),
scored AS (
    SELECT sl.region, t.theme, round_even(sc.s / sc.nq * 10, 0) / 10 AS score,
           coalesce(sc.nq, 0)::INTEGER AS n_questions
    FROM slices sl CROSS JOIN themes t
    LEFT JOIN scores sc ON sc.region IS NOT DISTINCT FROM sl.region AND sc.theme = t.theme
)
SELECT theme, region, row_number() OVER (PARTITION BY theme ORDER BY score DESC, region)::INTEGER AS rank, score
FROM scored WHERE region IS NOT NULL AND score IS NOT NULL
