-- Verbatim count of every verbatim slice, roll-ups and zero slices included.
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
opts AS (SELECT NULL::VARCHAR AS sentiment UNION ALL SELECT sentiment FROM sentiment_scale),
rows_ AS (
    SELECT v.region, t.channel, t.theme, o.sentiment AS opt
    FROM tagged t JOIN verb v USING (response_id, channel)
    JOIN opts o ON o.sentiment IS NULL OR o.sentiment = v.sentiment
),
counts AS (
    SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, channel, theme, opt, count(*) AS n
    FROM rows_
    GROUP BY GROUPING SETS ((region, channel, theme, opt), (channel, theme, opt))
    HAVING grouping(region) = 1 OR region IS NOT NULL
)
SELECT sl.region, ch.channel, th.theme, o.sentiment, coalesce(c.n, 0)::BIGINT AS n_verbatims
FROM slices sl CROSS JOIN chans ch CROSS JOIN themes th CROSS JOIN opts o
LEFT JOIN counts c ON c.region IS NOT DISTINCT FROM sl.region AND c.channel = ch.channel
     AND c.theme = th.theme AND c.opt IS NOT DISTINCT FROM o.sentiment
