-- Known sentiments occurring in each channel.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
),
present AS (
    SELECT 'experience' AS channel, sent_experience AS sentiment FROM cur
    UNION SELECT 'recommendation', sent_reco FROM cur
    UNION SELECT 'suggestion', sent_suggest FROM cur
)
SELECT p.channel, p.sentiment, s.display_label, s.sort_order::INTEGER AS sort_order
FROM present p JOIN sentiment_scale s ON s.sentiment = p.sentiment
