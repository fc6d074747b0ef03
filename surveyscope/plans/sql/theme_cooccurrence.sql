-- Verbatims matching both themes of each pair per slice and channel.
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
tagged AS (
    SELECT v.response_id, v.channel, k.theme, count(DISTINCT k.keyword) AS relevance
    FROM verb v JOIN theme_keywords k ON contains(lower(v.text), k.keyword)
    GROUP BY v.response_id, v.channel, k.theme
),
themes AS (SELECT theme FROM theme_keywords UNION SELECT theme FROM theme_questions),
chans AS (SELECT channel FROM channels),
slices AS (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL UNION ALL SELECT NULL),
pairs AS (SELECT a.theme AS theme_a, b.theme AS theme_b FROM themes a JOIN themes b ON a.theme < b.theme),
both_ AS (
    SELECT CASE WHEN grouping(v.region) = 1 THEN NULL ELSE v.region END AS region, a.channel,
           a.theme AS theme_a, b.theme AS theme_b, count(*) AS n
    FROM tagged a JOIN tagged b ON a.response_id = b.response_id AND a.channel = b.channel AND a.theme < b.theme
    JOIN verb v ON v.response_id = a.response_id AND v.channel = a.channel
    GROUP BY GROUPING SETS ((v.region, a.channel, a.theme, b.theme), (a.channel, a.theme, b.theme))
    HAVING grouping(v.region) = 1 OR v.region IS NOT NULL
)
SELECT sl.region, ch.channel, p.theme_a, p.theme_b, coalesce(x.n, 0)::BIGINT AS n_both
FROM slices sl CROSS JOIN chans ch CROSS JOIN pairs p
LEFT JOIN both_ x ON x.region IS NOT DISTINCT FROM sl.region AND x.channel = ch.channel
     AND x.theme_a = p.theme_a AND x.theme_b = p.theme_b
