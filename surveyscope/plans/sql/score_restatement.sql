-- Theme scores of each month as they stood at its end, and as they stand now.
WITH versions AS (SELECT DISTINCT * FROM survey_responses),
months AS (SELECT DISTINCT date_trunc('month', submitted_at)::DATE AS month FROM versions),
views AS (
    SELECT m.month, 'published' AS view, v.* FROM months m JOIN versions v ON v.updated_at < m.month + INTERVAL 1 MONTH
    UNION ALL
    SELECT m.month, 'final', v.* FROM months m CROSS JOIN versions v
),
cur AS (
    SELECT * FROM (SELECT * FROM views QUALIFY row_number() OVER (PARTITION BY month, view, response_id ORDER BY updated_at DESC) = 1)
    WHERE date_trunc('month', submitted_at)::DATE = month
),
num AS (UNPIVOT (SELECT month, view, COLUMNS('^q_') FROM cur) ON COLUMNS('^q_') INTO NAME question VALUE value),
lik AS (UNPIVOT (SELECT month, view, COLUMNS('^likert_') FROM cur) ON COLUMNS('^likert_') INTO NAME question VALUE label),
answers AS (
    SELECT month, view, question, value::DOUBLE AS value FROM num
    UNION ALL
    SELECT month, view, question, l.score::DOUBLE FROM lik JOIN likert_scale l ON lik.label = l.answer_label
),
means AS (
    SELECT month, view, question, avg(value) AS m FROM answers
    GROUP BY ALL HAVING max(value) <= 10
),
scores AS (SELECT month, view, theme, avg(m) AS score FROM means JOIN theme_questions USING (question) GROUP BY ALL),
sizes AS (SELECT month, view, count(*) AS n FROM cur GROUP BY ALL),
cells AS (SELECT DISTINCT s.month, t.theme FROM sizes s CROSS JOIN theme_questions t)
SELECT c.month, c.theme, coalesce(ps.n, 0) AS published_responses, coalesce(fs.n, 0) AS final_responses,
       p.score AS published_score, f.score AS final_score
FROM cells c
LEFT JOIN sizes ps ON ps.month = c.month AND ps.view = 'published'
LEFT JOIN sizes fs ON fs.month = c.month AND fs.view = 'final'
LEFT JOIN scores p ON p.month = c.month AND p.theme = c.theme AND p.view = 'published'
LEFT JOIN scores f ON f.month = c.month AND f.theme = c.theme AND f.view = 'final'
