-- Content words with accents folded, and how many of them carried accents.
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
words AS (
    SELECT region, channel, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_\p{Mn}]+')) AS spelt FROM verb
),
content AS (
    SELECT region, channel, spelt, strip_accents(spelt) AS word FROM words
    WHERE regexp_full_match(strip_accents(spelt), '[a-z]{4,}')
      AND strip_accents(spelt) NOT IN (SELECT strip_accents(lower(word)) FROM stop_words)
)
SELECT region, channel, word, count(*) AS n, count(*) FILTER (WHERE spelt <> word) AS n_accented
FROM content GROUP BY GROUPING SETS ((region, channel, word), (channel, word))
HAVING grouping(region) = 1 OR region IS NOT NULL
