-- The 100 most frequent content words per channel (exact counts).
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
)
SELECT channel, rank::INTEGER AS rank, word, n FROM (
    SELECT channel, word, count(*)::BIGINT AS n,
           row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, word) AS rank
    FROM content GROUP BY channel, word
) WHERE rank <= 100
