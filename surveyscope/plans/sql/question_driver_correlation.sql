-- Correlation of each valid question with satisfaction per region slice.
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
pairs AS (
    SELECT cur.region, a.question, a.value AS x, CASE WHEN regexp_full_match(trim(cur.sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(cur.sat_overall, ' ' || chr(9)) AS DOUBLE) END AS y
    FROM answers a JOIN cur USING (response_id)
),
ok AS (SELECT * FROM pairs WHERE x BETWEEN 0 AND 10 AND y BETWEEN 0 AND 10),
corrs AS (
    SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, question,
           count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS c
    FROM ok GROUP BY GROUPING SETS ((region, question), (question))
    HAVING grouping(region) = 1 OR region IS NOT NULL
)
SELECT v.region, v.question, coalesce(c.n, 0)::BIGINT AS n_pairs,
       CASE WHEN c.n >= 2 AND c.vx > 0 AND c.vy > 0 THEN c.c / sqrt(c.vx * c.vy) END AS correlation
FROM valid v LEFT JOIN corrs c ON c.region IS NOT DISTINCT FROM v.region AND c.question = v.question
