-- Verbatims hit by each keyword per region slice and channel, zeros kept.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
verb AS (
    SELECT response_id, region, site_id, submitted_at, 'experience' AS channel,
           text_experience AS text, sent_experience AS sentiment FROM cur WHERE text_experience IS NOT NULL
    UNION ALL
    SELECT response_id, region, site_id, submitted_at, 'recommendation', text_reco, sent_reco
    FROM cur WHERE text_reco IS NOT NULL
    UNION ALL
    SELECT response_id, region, site_id, submitted_at, 'suggestion', text_suggest, sent_suggest
    FROM cur WHERE text_suggest IS NOT NULL
),
chans AS (SELECT channel FROM channels),
slices AS (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL UNION ALL SELECT NULL),
hits AS (
    SELECT CASE WHEN grouping(v.region) = 1 THEN NULL ELSE v.region END AS region, v.channel, k.keyword,
           count(*) AS n
    FROM verb v JOIN (SELECT DISTINCT keyword FROM theme_keywords) k ON contains(lower(v.text), k.keyword)
    GROUP BY GROUPING SETS ((v.region, v.channel, k.keyword), (v.channel, k.keyword))
    HAVING grouping(v.region) = 1 OR v.region IS NOT NULL
)
SELECT sl.region, ch.channel, k.theme, k.keyword, coalesce(h.n, 0)::BIGINT AS hits
FROM slices sl CROSS JOIN chans ch CROSS JOIN (SELECT DISTINCT theme, keyword FROM theme_keywords) k
LEFT JOIN hits h ON h.region IS NOT DISTINCT FROM sl.region AND h.channel = ch.channel AND h.keyword = k.keyword
