-- The 15 most frequent words of each verbatim slice.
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
toks AS (
    SELECT response_id, channel, region, sentiment, unnest(w) AS word, unnest(generate_series(1, len(w)))::INTEGER AS position
    FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS w FROM verb)
),
content AS (
    SELECT * FROM toks
    WHERE regexp_full_match(word, '[a-z]{4,}') AND word NOT IN (SELECT word FROM stop_words)
),
opts AS (SELECT NULL::VARCHAR AS sentiment UNION ALL SELECT sentiment FROM sentiment_scale),
rows_ AS (
    SELECT c.region, c.channel, t.theme, o.sentiment AS opt, c.word, c.response_id, c.position
    FROM content c JOIN tagged t USING (response_id, channel)
    JOIN opts o ON o.sentiment IS NULL OR o.sentiment = c.sentiment
),
wc AS (
    SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, channel, theme,
           opt AS sentiment, word, count(*)::BIGINT AS n,
           min(struct_pack(r := response_id, p := position)) AS f
    FROM rows_
    GROUP BY GROUPING SETS ((region, channel, theme, opt, word), (channel, theme, opt, word))
    HAVING grouping(region) = 1 OR region IS NOT NULL
)
SELECT region, channel, theme, sentiment, rank::INTEGER AS rank, word, n FROM (
    SELECT *, row_number() OVER (PARTITION BY region, channel, theme, sentiment ORDER BY n DESC, f.r, f.p) AS rank FROM wc
) WHERE rank <= 15
