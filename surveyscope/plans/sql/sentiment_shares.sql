-- Whole-number positive, negative and mixed shares per slice, channel, theme.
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
counts AS (
    SELECT CASE WHEN grouping(v.region) = 1 THEN NULL ELSE v.region END AS region, t.channel, t.theme,
           count(v.sentiment) AS n,
           count(*) FILTER (WHERE v.sentiment IN ('Very Positive', 'Positive')) AS pos,
           count(*) FILTER (WHERE v.sentiment IN ('Very Negative', 'Negative')) AS neg,
           count(*) FILTER (WHERE v.sentiment = 'Mixed') AS mix
    FROM tagged t JOIN verb v USING (response_id, channel)
    GROUP BY GROUPING SETS ((v.region, t.channel, t.theme), (t.channel, t.theme))
    HAVING grouping(v.region) = 1 OR v.region IS NOT NULL
)
SELECT sl.region, ch.channel, th.theme, coalesce(c.n, 0)::BIGINT AS n_labelled,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE round_even(c.pos / c.n * 100, 0) END::INTEGER AS positive_pct,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE round_even(c.neg / c.n * 100, 0) END::INTEGER AS negative_pct,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0 ELSE round_even(c.mix / c.n * 100, 0) END::INTEGER AS mixed_pct
FROM slices sl CROSS JOIN chans ch CROSS JOIN themes th
LEFT JOIN counts c ON c.region IS NOT DISTINCT FROM sl.region AND c.channel = ch.channel AND c.theme = th.theme
