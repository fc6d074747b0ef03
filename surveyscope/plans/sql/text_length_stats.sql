-- Answer counts and lengths per region slice and channel.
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
SELECT CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region, channel, count(*)::BIGINT AS n_texts,
       count(*) FILTER (WHERE regexp_full_match(text, '[\s\pZ]*'))::BIGINT AS n_blank,
       avg(length(text)) AS mean_chars, max(length(text))::INTEGER AS max_chars
FROM verb GROUP BY GROUPING SETS ((region, channel), (channel)) HAVING grouping(region) = 1 OR region IS NOT NULL
