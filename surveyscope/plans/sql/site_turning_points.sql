-- The day that best splits each site's satisfaction answers into earlier and later ones.
WITH cur AS (
    SELECT site_id, submitted_at::DATE AS day,
           CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS sat
    FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
answers AS (SELECT * FROM cur WHERE sat BETWEEN 0 AND 10),
sides AS (
    SELECT d.site_id, d.day, count(*) FILTER (WHERE a.day < d.day) AS n_before, count(*) FILTER (WHERE a.day >= d.day) AS n_after,
           avg(a.sat) FILTER (WHERE a.day < d.day) AS mean_before, avg(a.sat) FILTER (WHERE a.day >= d.day) AS mean_after,
           count(*) * sum(a.sat) FILTER (WHERE a.day < d.day) - n_before * sum(a.sat) AS apart,
           count(*) * sum(a.sat * a.sat) - sum(a.sat) ** 2 AS deviation
    FROM (SELECT DISTINCT site_id, day FROM answers) d JOIN answers a USING (site_id)
    GROUP BY d.site_id, d.day
),
gains AS (
    SELECT *, apart ** 2 / (n_before * n_after) AS explained, explained / (n_before + n_after) AS gain FROM sides WHERE n_before > 0
)
SELECT site_id, day AS turning_day, n_before, n_after, mean_before, mean_after,
       CASE WHEN deviation < 1e-9 THEN 0 ELSE round(explained / deviation, 6) END AS share_explained
FROM (SELECT *, max(gain) OVER (PARTITION BY site_id) AS best FROM gains) WHERE gain >= best - 1e-9
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY day) = 1
