-- Distinct theme keywords contained in each verbatim, per matched theme.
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
)
SELECT response_id, channel, theme, relevance::INTEGER AS relevance FROM tagged
