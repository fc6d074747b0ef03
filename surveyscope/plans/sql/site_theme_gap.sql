-- Site theme scores against the listed region's scores.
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
tq AS (SELECT DISTINCT theme, question, question_order FROM theme_questions),
themes AS (SELECT theme FROM theme_keywords UNION SELECT theme FROM theme_questions),
site_stats AS (
    SELECT cur.site_id, a.question, count(a.value) AS n, avg(a.value) AS m, max(a.value) AS x
    FROM answers a JOIN cur USING (response_id) GROUP BY cur.site_id, a.question
),
site_scores AS (
    SELECT v.site_id, tq.theme, count(*) AS nq, sum(v.m ORDER BY tq.question_order) AS s
    FROM site_stats v JOIN tq ON tq.question = v.question WHERE v.n > 0 AND v.x <= 10
    GROUP BY v.site_id, tq.theme
),
site_scored AS (
    SELECT g.site_id, t.theme, round_even(sc.s / sc.nq * 10, 0) / 10 AS score
    FROM (SELECT DISTINCT site_id FROM cur) g CROSS JOIN themes t
    LEFT JOIN site_scores sc ON sc.site_id = g.site_id AND sc.theme = t.theme
),
region_stats AS (
    SELECT cur.region, a.question, count(a.value) AS n, avg(a.value) AS m, max(a.value) AS x
    FROM answers a JOIN cur USING (response_id) WHERE cur.region IS NOT NULL GROUP BY cur.region, a.question
),
region_scores AS (
    SELECT v.region, tq.theme, count(*) AS nq, sum(v.m ORDER BY tq.question_order) AS s
    FROM region_stats v JOIN tq ON tq.question = v.question WHERE v.n > 0 AND v.x <= 10
    GROUP BY v.region, tq.theme
),
region_scored AS (
    SELECT g.region, t.theme, round_even(sc.s / sc.nq * 10, 0) / 10 AS score
    FROM (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL) g CROSS JOIN themes t
    LEFT JOIN region_scores sc ON sc.region = g.region AND sc.theme = t.theme
)
SELECT s.site_id, si.region AS site_region, s.theme, s.score AS site_score, r.score AS region_score,
       round_even((s.score - r.score) * 10, 0) / 10 AS gap
FROM site_scored s JOIN sites si ON si.site_id = s.site_id
LEFT JOIN region_scored r ON r.region = si.region AND r.theme = s.theme
