-- Month-over-month change of each theme's score.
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
keyed AS (SELECT response_id, strftime(submitted_at, '%Y-%m') AS month FROM cur),
stats AS (
    SELECT k.month, a.question, count(a.value) AS n, avg(a.value) AS m, max(a.value) AS x
    FROM answers a JOIN keyed k USING (response_id)
    GROUP BY k.month, a.question
),
valid AS (SELECT * FROM stats WHERE n > 0 AND x <= 10),
tq AS (SELECT DISTINCT theme, question, question_order FROM theme_questions),
scores AS (
    SELECT v.month, tq.theme, count(*) AS nq, sum(v.m ORDER BY tq.question_order) AS s
    FROM valid v JOIN tq ON tq.question = v.question
    GROUP BY v.month, tq.theme
),
themes AS (SELECT theme FROM theme_keywords UNION SELECT theme FROM theme_questions),
groups AS (SELECT DISTINCT strftime(submitted_at, '%Y-%m') AS month FROM cur),
monthly AS (
SELECT g.month, t.theme, round_even(sc.s / sc.nq * 10, 0) / 10 AS score,
       coalesce(sc.nq, 0)::INTEGER AS n_questions
FROM groups g CROSS JOIN themes t
LEFT JOIN scores sc ON sc.month = g.month AND sc.theme = t.theme
)
SELECT m.month, m.theme, m.score, p.score AS prev_score, round_even((m.score - p.score) * 10, 0) / 10 AS delta
FROM monthly m LEFT JOIN monthly p
  ON p.theme = m.theme AND p.month = strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
