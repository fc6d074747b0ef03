-- What was typed as the region of each response, and the known region it becomes.
WITH cur AS (
    SELECT response_id, site_id, region AS typed_region FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
known AS (SELECT DISTINCT region FROM sites),
told AS (
    SELECT cur.*, coalesce(
               (SELECT min(region) FROM known WHERE region = typed_region),
               (SELECT min(region) FROM known WHERE lower(trim(region, chr(9) || chr(10) || chr(13) || chr(160) || ' ')) = lower(trim(typed_region, chr(9) || chr(10) || chr(13) || chr(160) || ' ')))) AS match,
           (SELECT min(region) FROM sites WHERE sites.site_id = cur.site_id) AS own
    FROM cur
)
SELECT response_id, site_id, typed_region, coalesce(match, own) AS region,
       CASE WHEN match IS NOT NULL THEN 'typed' WHEN own IS NOT NULL THEN 'site' ELSE 'none' END AS origin
FROM told
