-- Monthly change in mean satisfaction, split into opinion and mix, per site region and over all sites.
WITH cur AS (
    SELECT site_id, date_trunc('month', submitted_at)::DATE AS month,
           CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END AS sat
    FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
answers AS (
    SELECT cur.*, slice.region FROM cur JOIN sites USING (site_id), unnest([sites.region, NULL]) AS slice(region)
    WHERE sat BETWEEN 0 AND 10
),
months AS (SELECT region, month, avg(sat) AS mean, count(*) AS n FROM answers GROUP BY ALL),
by_site AS (
    SELECT a.region, a.month, a.site_id, avg(a.sat) AS mean, count(*) / any_value(m.n) AS weight
    FROM answers a JOIN months m ON m.month = a.month AND m.region IS NOT DISTINCT FROM a.region GROUP BY ALL
),
opinion AS (
    SELECT b.region, b.month, sum((a.weight + b.weight) / 2 * (b.mean - a.mean)) AS change
    FROM by_site a JOIN by_site b ON a.site_id = b.site_id AND a.region IS NOT DISTINCT FROM b.region AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT b.region AS site_region, b.month, a.mean AS previous_mean, b.mean AS current_mean,
       round(coalesce(o.change, 0), 6) AS opinion_change, round(b.mean - a.mean - coalesce(o.change, 0), 6) AS mix_change
FROM months a JOIN months b ON a.region IS NOT DISTINCT FROM b.region AND b.month = a.month + INTERVAL 1 MONTH
LEFT JOIN opinion o ON o.month = b.month AND o.region IS NOT DISTINCT FROM b.region
