-- Theme mentions next to those found with accents folded.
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
themes AS (SELECT theme FROM theme_keywords UNION SELECT theme FROM theme_questions),
slices AS (SELECT DISTINCT region FROM cur WHERE region IS NOT NULL UNION ALL SELECT NULL),
told AS (
    SELECT v.region, v.channel, k.theme, v.response_id,
           bool_or(contains(lower(v.text), k.keyword)) AS plain,
           bool_or(contains(strip_accents(lower(v.text)), strip_accents(lower(k.keyword)))) AS folded
    FROM verb v CROSS JOIN theme_keywords k
    GROUP BY ALL
)
SELECT sl.region, th.theme, ch.channel,
       count(*) FILTER (WHERE plain) AS mentions, count(*) FILTER (WHERE folded) AS folded_mentions
FROM slices sl CROSS JOIN themes th CROSS JOIN channels ch
LEFT JOIN told t ON (sl.region IS NULL OR t.region = sl.region) AND t.theme = th.theme AND t.channel = ch.channel
GROUP BY sl.region, th.theme, ch.channel
