-- The first 80 verbatims of each verbatim slice in response order.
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
opts AS (SELECT NULL::VARCHAR AS sentiment UNION ALL SELECT sentiment FROM sentiment_scale),
sliced AS (
    SELECT s.region, t.channel, t.theme, o.sentiment, v.response_id, t.relevance, v.text, v.sentiment AS raw_sentiment
    FROM tagged t JOIN verb v USING (response_id, channel)
    JOIN opts o ON o.sentiment IS NULL OR o.sentiment = v.sentiment
    JOIN (SELECT DISTINCT region AS region FROM cur WHERE region IS NOT NULL UNION ALL SELECT NULL) s
      ON s.region IS NULL OR s.region = v.region
)
SELECT region, channel, theme, sentiment, rank::INTEGER AS rank, response_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY region, channel, theme, sentiment ORDER BY response_id) AS rank
    FROM sliced
) WHERE rank <= 80
