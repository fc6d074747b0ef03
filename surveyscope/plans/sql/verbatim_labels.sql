-- Display label and polarity of every verbatim's sentiment.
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
)
SELECT v.response_id, v.channel, v.sentiment,
       CASE WHEN v.sentiment IS NULL THEN '' ELSE coalesce(s.display_label, v.sentiment) END AS display_label,
       coalesce(s.polarity, 'neutral') AS polarity
FROM verb v LEFT JOIN sentiment_scale s ON s.sentiment = v.sentiment
