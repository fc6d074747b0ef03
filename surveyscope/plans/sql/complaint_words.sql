-- Odds of each content word in negative against positive verbatims.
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
toks AS (
    SELECT response_id, channel, region, sentiment, unnest(w) AS word, unnest(generate_series(1, len(w)))::INTEGER AS position
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS w FROM verb)
),
content AS (
    SELECT * FROM toks
    WHERE regexp_full_match(word, '[a-z]{4,}') AND word NOT IN (SELECT word FROM stop_words)
),
told AS (
    SELECT response_id, channel, s.polarity FROM verb v JOIN sentiment_scale s ON s.sentiment = v.sentiment
    WHERE s.polarity IN ('negative', 'positive')
),
sizes AS (
    SELECT channel, count(*) FILTER (WHERE polarity = 'negative') AS nn, count(*) FILTER (WHERE polarity = 'positive') AS np
    FROM told GROUP BY channel
),
counts AS (
    SELECT channel, word, count(*) FILTER (WHERE polarity = 'negative') AS a, count(*) FILTER (WHERE polarity = 'positive') AS b
    FROM (SELECT DISTINCT response_id, channel, word FROM content) JOIN told USING (response_id, channel)
    GROUP BY channel, word
)
SELECT channel, word, a AS n_negative, b AS n_positive,
       ((a + 0.5) / (nn - a + 0.5)) / ((b + 0.5) / (np - b + 0.5)) AS odds_ratio
FROM counts JOIN sizes USING (channel)
