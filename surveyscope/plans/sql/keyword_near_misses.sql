-- Words one letter away from a theme keyword, and the verbatims they hide from the theme; accents folded.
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
texts AS (SELECT response_id, channel, strip_accents(lower(text)) AS folded FROM verb),
words AS (
    SELECT DISTINCT response_id, channel, folded, unnest(regexp_extract_all(folded, '[\p{L}\p{N}_]+')) AS word FROM texts
),
content AS (
    SELECT * FROM words WHERE regexp_full_match(word, '[a-z]{4,}') AND word NOT IN (SELECT strip_accents(lower(word)) FROM stop_words)
),
lexicon AS (SELECT DISTINCT theme, keyword, strip_accents(lower(keyword)) AS plain FROM theme_keywords),
near AS (
    SELECT l.theme, l.keyword, v.word FROM (SELECT DISTINCT word FROM content) v JOIN lexicon l ON levenshtein(v.word, l.plain) = 1
    WHERE NOT EXISTS (SELECT 1 FROM lexicon o WHERE o.theme = l.theme AND contains(v.word, o.plain))
),
tagged AS (SELECT DISTINCT t.response_id, t.channel, l.theme FROM texts t JOIN lexicon l ON contains(t.folded, l.plain))
SELECT n.theme, n.keyword, n.word, count(*) AS n_verbatims, count(*) FILTER (WHERE t.theme IS NULL) AS n_hidden
FROM near n JOIN content c USING (word)
LEFT JOIN tagged t ON t.response_id = c.response_id AND t.channel = c.channel AND t.theme = n.theme
GROUP BY n.theme, n.keyword, n.word
