-- Rule-breaking response versions with their sorted issues.
WITH versions AS (SELECT DISTINCT * FROM survey_responses),
flagged AS (
    SELECT response_id, updated_at,
           list_sort(list_filter([
               CASE WHEN sat_overall IS NOT NULL AND (CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) IS NULL THEN 'sat_overall:unparseable' END,
               CASE WHEN nps_score IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nps_score, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(nps_score, ' ' || chr(9)) AS DOUBLE) END) IS NULL THEN 'nps_score:unparseable' END,
               CASE WHEN (CASE WHEN regexp_full_match(trim(sat_overall, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(sat_overall, ' ' || chr(9)) AS DOUBLE) END) NOT BETWEEN 0 AND 10 THEN 'sat_overall:out_of_range' END,
               CASE WHEN q_trust_relationship NOT BETWEEN 0 AND 10 THEN 'q_trust_relationship:out_of_range' END,
               CASE WHEN q_emotional_security NOT BETWEEN 0 AND 10 THEN 'q_emotional_security:out_of_range' END,
               CASE WHEN q_site_security NOT BETWEEN 0 AND 10 THEN 'q_site_security:out_of_range' END,
               CASE WHEN q_confidence_level NOT BETWEEN 0 AND 10 THEN 'q_confidence_level:out_of_range' END,
               CASE WHEN q_incident_handling NOT BETWEEN 0 AND 10 THEN 'q_incident_handling:out_of_range' END,
               CASE WHEN q_child_health NOT BETWEEN 0 AND 10 THEN 'q_child_health:out_of_range' END,
               CASE WHEN q_free_play NOT BETWEEN 0 AND 10 THEN 'q_free_play:out_of_range' END,
               CASE WHEN q_play_activities NOT BETWEEN 0 AND 10 THEN 'q_play_activities:out_of_range' END,
               CASE WHEN q_sleep_quality NOT BETWEEN 0 AND 10 THEN 'q_sleep_quality:out_of_range' END,
               CASE WHEN q_child_rhythm NOT BETWEEN 0 AND 10 THEN 'q_child_rhythm:out_of_range' END,
               CASE WHEN q_development NOT BETWEEN 0 AND 10 THEN 'q_development:out_of_range' END,
               CASE WHEN q_special_needs NOT BETWEEN 0 AND 10 THEN 'q_special_needs:out_of_range' END,
               CASE WHEN q_language_acquisition NOT BETWEEN 0 AND 10 THEN 'q_language_acquisition:out_of_range' END,
               CASE WHEN q_socialisation NOT BETWEEN 0 AND 10 THEN 'q_socialisation:out_of_range' END,
               CASE WHEN q_handover_quality NOT BETWEEN 0 AND 10 THEN 'q_handover_quality:out_of_range' END,
               CASE WHEN q_handover_quality_2 NOT BETWEEN 0 AND 10 THEN 'q_handover_quality_2:out_of_range' END,
               CASE WHEN q_family_information NOT BETWEEN 0 AND 10 THEN 'q_family_information:out_of_range' END,
               CASE WHEN q_parenting_support NOT BETWEEN 0 AND 10 THEN 'q_parenting_support:out_of_range' END,
               CASE WHEN q_family_events NOT BETWEEN 0 AND 10 THEN 'q_family_events:out_of_range' END,
               CASE WHEN q_communication_tools NOT BETWEEN 0 AND 10 THEN 'q_communication_tools:out_of_range' END,
               CASE WHEN likert_listening IS NOT NULL AND likert_listening NOT IN (SELECT answer_label FROM likert_scale) THEN 'likert_listening:unmapped' END,
               CASE WHEN likert_involvement IS NOT NULL AND likert_involvement NOT IN (SELECT answer_label FROM likert_scale) THEN 'likert_involvement:unmapped' END,
               CASE WHEN sent_experience IS NOT NULL AND sent_experience NOT IN (SELECT sentiment FROM sentiment_scale) THEN 'sent_experience:unknown' END,
               CASE WHEN sent_reco IS NOT NULL AND sent_reco NOT IN (SELECT sentiment FROM sentiment_scale) THEN 'sent_reco:unknown' END,
               CASE WHEN sent_suggest IS NOT NULL AND sent_suggest NOT IN (SELECT sentiment FROM sentiment_scale) THEN 'sent_suggest:unknown' END,
               CASE WHEN region IS NULL THEN 'region:missing' END
           ], lambda x: x IS NOT NULL)) AS issues
    FROM versions
)
SELECT response_id, updated_at, issues, len(issues)::INTEGER AS n_issues FROM flagged WHERE len(issues) > 0
