-- Headline means per region slice (named regions, plus the all slice as region NULL).
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
v AS (
    SELECT region,
           CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)),
                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS sat,
           CASE WHEN regexp_full_match(trim(nps_score, ' ' || chr(9)),
                    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(nps_score, ' ' || chr(9)) AS DOUBLE) END AS nps,
           q_confidence_level AS conf
    FROM cur
)
SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region,
       count(*)::BIGINT AS n_responses,
       avg(sat) AS sat_mean, avg(nps) AS nps_mean, avg(conf) AS confidence_mean
FROM v
GROUP BY GROUPING SETS ((region), ())
HAVING grouping(region) = 1 OR region IS NOT NULL
