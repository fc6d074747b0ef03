-- Headline means per submission date over current responses.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(submitted_at AS DATE) AS day, count(*)::BIGINT AS n_responses,
       avg(CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) AS sat_mean,
       avg(CASE WHEN regexp_full_match(trim(nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(nps_score, ' ' || chr(9)) AS DOUBLE) END) AS nps_mean,
       avg(q_confidence_level) AS confidence_mean
FROM cur GROUP BY 1
