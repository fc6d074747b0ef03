-- Mean satisfaction and recommendation per channel and raw sentiment.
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
SELECT v.channel, v.sentiment, count(*)::BIGINT AS n_verbatims,
       avg(CASE WHEN regexp_full_match(trim(cur.sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(cur.sat_overall, ' ' || chr(9)) AS DOUBLE) END) AS sat_mean,
       avg(CASE WHEN regexp_full_match(trim(cur.nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(cur.nps_score, ' ' || chr(9)) AS DOUBLE) END) AS nps_mean
FROM verb v JOIN cur USING (response_id) GROUP BY ALL
