-- Agreement answers scored by exact label match.
WITH cur AS (
    SELECT * FROM survey_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY updated_at DESC) = 1
)
SELECT response_id,
       (SELECT score FROM likert_scale WHERE answer_label = cur.likert_listening)::INTEGER AS likert_listening_num,
       (SELECT score FROM likert_scale WHERE answer_label = cur.likert_involvement)::INTEGER AS likert_involvement_num
FROM cur
