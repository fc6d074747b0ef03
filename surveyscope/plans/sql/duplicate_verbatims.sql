-- Normalised texts given by at least two responses.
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
n AS (
    SELECT response_id, trim(regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g'), ' ') AS norm_text FROM verb
)
SELECT norm_text, count(DISTINCT response_id)::BIGINT AS n_responses, count(*)::BIGINT AS n_verbatims,
       min(response_id) AS first_response_id
FROM n WHERE norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT response_id) >= 2
