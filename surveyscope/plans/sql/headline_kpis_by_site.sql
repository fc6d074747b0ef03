-- Headline means per site with its name and region.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT cur.site_id, s.site_name, s.region AS site_region, count(*)::BIGINT AS n_responses,
       avg(CASE WHEN regexp_full_match(trim(cur.sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(cur.sat_overall, ' ' || chr(9)) AS DOUBLE) END) AS sat_mean,
       avg(CASE WHEN regexp_full_match(trim(cur.nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(cur.nps_score, ' ' || chr(9)) AS DOUBLE) END) AS nps_mean,
       avg(cur.q_confidence_level) AS confidence_mean
FROM cur LEFT JOIN sites s ON s.site_id = cur.site_id
GROUP BY cur.site_id, s.site_name, s.region
