-- Nulls, blanks, unparseable, out-of-range and distinct values per column.
SELECT 'response_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE response_id IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT response_id)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'site_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE site_id IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT site_id)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'region' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE region IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE region IS NOT NULL AND regexp_full_match(region, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT region)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'mode' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE mode IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE mode IS NOT NULL AND regexp_full_match(mode, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT mode)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'submitted_at' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE submitted_at IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT submitted_at)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'updated_at' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE updated_at IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT updated_at)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'sat_overall' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE sat_overall IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE sat_overall IS NOT NULL AND regexp_full_match(sat_overall, '[\s\pZ]*')))::BIGINT AS n_blank, (count(*) FILTER (WHERE sat_overall IS NOT NULL AND (CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) IS NULL))::BIGINT AS n_unparseable, (count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) < 0 OR (CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT sat_overall)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'nps_score' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE nps_score IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE nps_score IS NOT NULL AND regexp_full_match(nps_score, '[\s\pZ]*')))::BIGINT AS n_blank, (count(*) FILTER (WHERE nps_score IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(nps_score, ' ' || chr(9)) AS DOUBLE) END) IS NULL))::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT nps_score)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_trust_relationship' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_trust_relationship IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_trust_relationship < 0 OR q_trust_relationship > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_trust_relationship)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_emotional_security' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_emotional_security IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_emotional_security < 0 OR q_emotional_security > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_emotional_security)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_site_security' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_site_security IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_site_security < 0 OR q_site_security > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_site_security)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_confidence_level' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_confidence_level IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_confidence_level < 0 OR q_confidence_level > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_confidence_level)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_incident_handling' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_incident_handling IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_incident_handling < 0 OR q_incident_handling > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_incident_handling)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_child_health' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_child_health IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_child_health < 0 OR q_child_health > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_child_health)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_free_play' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_free_play IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_free_play < 0 OR q_free_play > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_free_play)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_play_activities' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_play_activities IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_play_activities < 0 OR q_play_activities > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_play_activities)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_sleep_quality' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_sleep_quality IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_sleep_quality < 0 OR q_sleep_quality > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_sleep_quality)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_child_rhythm' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_child_rhythm IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_child_rhythm < 0 OR q_child_rhythm > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_child_rhythm)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_development' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_development IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_development < 0 OR q_development > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_development)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_special_needs' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_special_needs IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_special_needs < 0 OR q_special_needs > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_special_needs)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_language_acquisition' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_language_acquisition IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_language_acquisition < 0 OR q_language_acquisition > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_language_acquisition)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_socialisation' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_socialisation IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_socialisation < 0 OR q_socialisation > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_socialisation)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_handover_quality' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_handover_quality IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_handover_quality < 0 OR q_handover_quality > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_handover_quality)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_handover_quality_2' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_handover_quality_2 IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_handover_quality_2 < 0 OR q_handover_quality_2 > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_handover_quality_2)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_family_information' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_family_information IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_family_information < 0 OR q_family_information > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_family_information)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_parenting_support' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_parenting_support IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_parenting_support < 0 OR q_parenting_support > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_parenting_support)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_family_events' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_family_events IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_family_events < 0 OR q_family_events > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_family_events)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'q_communication_tools' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE q_communication_tools IS NULL)::BIGINT AS n_null,
       (0)::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (count(*) FILTER (WHERE q_communication_tools < 0 OR q_communication_tools > 10))::BIGINT AS n_out_of_range,
       count(DISTINCT q_communication_tools)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'likert_listening' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE likert_listening IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE likert_listening IS NOT NULL AND regexp_full_match(likert_listening, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT likert_listening)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'likert_involvement' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE likert_involvement IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE likert_involvement IS NOT NULL AND regexp_full_match(likert_involvement, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT likert_involvement)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'text_experience' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE text_experience IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE text_experience IS NOT NULL AND regexp_full_match(text_experience, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT text_experience)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'text_reco' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE text_reco IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE text_reco IS NOT NULL AND regexp_full_match(text_reco, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT text_reco)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'text_suggest' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE text_suggest IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE text_suggest IS NOT NULL AND regexp_full_match(text_suggest, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT text_suggest)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'sent_experience' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE sent_experience IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE sent_experience IS NOT NULL AND regexp_full_match(sent_experience, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT sent_experience)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'sent_reco' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE sent_reco IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE sent_reco IS NOT NULL AND regexp_full_match(sent_reco, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT sent_reco)::BIGINT AS n_distinct
FROM survey_responses
UNION ALL
SELECT 'sent_suggest' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE sent_suggest IS NULL)::BIGINT AS n_null,
       (count(*) FILTER (WHERE sent_suggest IS NOT NULL AND regexp_full_match(sent_suggest, '[\s\pZ]*')))::BIGINT AS n_blank, (0)::BIGINT AS n_unparseable, (0)::BIGINT AS n_out_of_range,
       count(DISTINCT sent_suggest)::BIGINT AS n_distinct
FROM survey_responses
