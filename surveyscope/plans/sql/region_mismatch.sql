-- Current responses whose region differs from their site's region.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT cur.response_id, cur.site_id, cur.region, s.region AS site_region,
       CASE WHEN s.region IS NULL THEN NULL
            ELSE lower(regexp_replace(cur.region, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = lower(regexp_replace(s.region, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) END AS formatting_only
FROM cur LEFT JOIN sites s ON s.site_id = cur.site_id
WHERE cur.region IS NOT NULL AND (s.region IS NULL OR cur.region <> s.region)
