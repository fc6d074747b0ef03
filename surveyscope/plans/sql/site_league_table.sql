-- Sites ranked within their region by mean satisfaction.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
p AS (
    SELECT site_id, count(x)::BIGINT AS n_sat, avg(x) AS sat_mean
    FROM (SELECT site_id, CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS x FROM cur) GROUP BY site_id
)
SELECT s.region, p.site_id, row_number() OVER (PARTITION BY s.region ORDER BY p.sat_mean DESC, p.site_id)::INTEGER AS position,
       p.n_sat, p.sat_mean
FROM p JOIN sites s USING (site_id) WHERE p.n_sat >= 20
