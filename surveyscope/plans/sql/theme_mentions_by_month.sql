-- Theme mentions and non-blank texts per month and channel.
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
months AS (SELECT DISTINCT strftime(submitted_at, '%Y-%m') AS month FROM cur),
counts AS (
    SELECT strftime(v.submitted_at, '%Y-%m') AS month, t.theme, t.channel, count(*) AS n
    FROM tagged t JOIN verb v USING (response_id, channel)
    GROUP BY ALL
),
texts AS (
    SELECT strftime(submitted_at, '%Y-%m') AS month, channel, count(*) AS n
    FROM verb WHERE NOT regexp_full_match(text, '[\s\pZ]*') GROUP BY ALL
)
SELECT m.month, th.theme, ch.channel, coalesce(c.n, 0)::BIGINT AS mentions,
       coalesce(x.n, 0)::BIGINT AS n_texts
FROM months m CROSS JOIN themes th CROSS JOIN chans ch
LEFT JOIN counts c ON c.month = m.month AND c.theme = th.theme AND c.channel = ch.channel
LEFT JOIN texts x ON x.month = m.month AND x.channel = ch.channel
