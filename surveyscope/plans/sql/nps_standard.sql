-- Standard net promoter score per region slice.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
v AS (SELECT region, CASE WHEN regexp_full_match(trim(nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(nps_score, ' ' || chr(9)) AS DOUBLE) END AS x FROM cur),
w AS (SELECT region, CASE WHEN x BETWEEN 0 AND 10 THEN x END AS x FROM v)
SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, count(x)::BIGINT AS n_valid,
       count(*) FILTER (WHERE x >= 9)::BIGINT AS promoters,
       count(*) FILTER (WHERE x > 6 AND x < 9)::BIGINT AS passives,
       count(*) FILTER (WHERE x <= 6)::BIGINT AS detractors,
       CASE WHEN count(x) > 0 THEN 100.0 * (count(*) FILTER (WHERE x >= 9) - count(*) FILTER (WHERE x <= 6)) / count(x) END AS nps
FROM w GROUP BY GROUPING SETS ((region), ()) HAVING grouping(region) = 1 OR region IS NOT NULL
