-- The 50 verbatims that answer each of three searches best (BM25 over content words, accents folded).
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
    SELECT response_id, channel, unnest(regexp_extract_all(strip_accents(lower(text)), '[\p{L}\p{N}_]+')) AS word FROM verb
),
content AS (
    SELECT * FROM words WHERE regexp_full_match(word, '[a-z]{4,}') AND word NOT IN (SELECT strip_accents(lower(word)) FROM stop_words)
),
lengths AS (SELECT response_id, channel, count(*) AS length FROM content GROUP BY ALL),
asked AS (
    SELECT * FROM (VALUES ('porte ouverte, sécurité', ['porte', 'ouverte', 'securite']),
                          ('sieste trop courte, dortoir bruyant', ['sieste', 'trop', 'courte', 'dortoir', 'bruyant']),
                          ('changement de direction', ['changement', 'direction'])) AS s(search, words)
),
terms AS (
    SELECT search, word FROM (SELECT search, unnest(words) AS word FROM asked)
    WHERE word NOT IN (SELECT strip_accents(lower(word)) FROM stop_words)
),
found AS (SELECT response_id, channel, word, count(*) AS f FROM content WHERE word IN (SELECT word FROM terms) GROUP BY ALL),
holding AS (SELECT word, count(*) AS d FROM found GROUP BY word),
size AS (SELECT (SELECT count(*) FROM verb) AS n, (SELECT sum(length) FROM lengths) / (SELECT count(*) FROM verb) AS mean_length),
scores AS (
    SELECT t.search, f.response_id, f.channel,
           round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM terms t JOIN found f USING (word) JOIN holding USING (word) JOIN lengths USING (response_id, channel), size
    GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, response_id, channel)::INTEGER AS rank,
       response_id, channel, score, text
FROM scores JOIN verb USING (response_id, channel)
QUALIFY rank <= 50
