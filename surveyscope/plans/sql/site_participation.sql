-- Silent sites, responses per place and satisfaction by size, per directorate and over all.
WITH cur AS (
    SELECT site_id, CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS sat
    FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
heard AS (SELECT site_id, count(*) AS n, count(sat) AS rated, sum(sat) AS total, avg(sat) AS mean FROM cur GROUP BY site_id),
listed AS (SELECT s.region, s.capacity, h.* FROM sites s LEFT JOIN heard h USING (site_id))
SELECT region AS site_region, count(*) AS n_sites, count(*) FILTER (WHERE n IS NULL) AS n_silent_sites,
       sum(capacity)::BIGINT AS places, coalesce(sum(n), 0)::BIGINT AS n_responses,
       coalesce(sum(n), 0) / nullif(sum(capacity), 0) AS responses_per_place,
       sum(total) / nullif(sum(rated), 0) AS sat_mean,
       sum(mean * capacity) / nullif(sum(capacity) FILTER (WHERE rated > 0), 0) AS sat_mean_by_places
FROM listed GROUP BY GROUPING SETS ((region), ())
