-- Edited responses: versions, first and last save, changed columns.
WITH versions AS (SELECT DISTINCT * FROM survey_responses),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY updated_at) AS k,
           count(*) OVER (PARTITION BY response_id) AS nv
    FROM versions
),
f AS (SELECT * FROM ranked WHERE k = 1 AND nv >= 2),
l AS (SELECT * FROM ranked WHERE k = nv AND nv >= 2)
SELECT f.response_id, f.nv::INTEGER AS n_versions, f.updated_at AS first_updated_at, l.updated_at AS last_updated_at,
       list_filter([
               CASE WHEN f.likert_involvement IS DISTINCT FROM l.likert_involvement THEN 'likert_involvement' END,
               CASE WHEN f.likert_listening IS DISTINCT FROM l.likert_listening THEN 'likert_listening' END,
               CASE WHEN f.mode IS DISTINCT FROM l.mode THEN 'mode' END,
               CASE WHEN f.nps_score IS DISTINCT FROM l.nps_score THEN 'nps_score' END,
               CASE WHEN f.q_child_health IS DISTINCT FROM l.q_child_health THEN 'q_child_health' END,
               CASE WHEN f.q_child_rhythm IS DISTINCT FROM l.q_child_rhythm THEN 'q_child_rhythm' END,
               CASE WHEN f.q_communication_tools IS DISTINCT FROM l.q_communication_tools THEN 'q_communication_tools' END,
               CASE WHEN f.q_confidence_level IS DISTINCT FROM l.q_confidence_level THEN 'q_confidence_level' END,
               CASE WHEN f.q_development IS DISTINCT FROM l.q_development THEN 'q_development' END,
               CASE WHEN f.q_emotional_security IS DISTINCT FROM l.q_emotional_security THEN 'q_emotional_security' END,
               CASE WHEN f.q_family_events IS DISTINCT FROM l.q_family_events THEN 'q_family_events' END,
               CASE WHEN f.q_family_information IS DISTINCT FROM l.q_family_information THEN 'q_family_information' END,
               CASE WHEN f.q_free_play IS DISTINCT FROM l.q_free_play THEN 'q_free_play' END,
               CASE WHEN f.q_handover_quality IS DISTINCT FROM l.q_handover_quality THEN 'q_handover_quality' END,
               CASE WHEN f.q_handover_quality_2 IS DISTINCT FROM l.q_handover_quality_2 THEN 'q_handover_quality_2' END,
               CASE WHEN f.q_incident_handling IS DISTINCT FROM l.q_incident_handling THEN 'q_incident_handling' END,
               CASE WHEN f.q_language_acquisition IS DISTINCT FROM l.q_language_acquisition THEN 'q_language_acquisition' END,
               CASE WHEN f.q_parenting_support IS DISTINCT FROM l.q_parenting_support THEN 'q_parenting_support' END,
               CASE WHEN f.q_play_activities IS DISTINCT FROM l.q_play_activities THEN 'q_play_activities' END,
               CASE WHEN f.q_site_security IS DISTINCT FROM l.q_site_security THEN 'q_site_security' END,
               CASE WHEN f.q_sleep_quality IS DISTINCT FROM l.q_sleep_quality THEN 'q_sleep_quality' END,
               CASE WHEN f.q_socialisation IS DISTINCT FROM l.q_socialisation THEN 'q_socialisation' END,
               CASE WHEN f.q_special_needs IS DISTINCT FROM l.q_special_needs THEN 'q_special_needs' END,
               CASE WHEN f.q_trust_relationship IS DISTINCT FROM l.q_trust_relationship THEN 'q_trust_relationship' END,
               CASE WHEN f.region IS DISTINCT FROM l.region THEN 'region' END,
               CASE WHEN f.sat_overall IS DISTINCT FROM l.sat_overall THEN 'sat_overall' END,
               CASE WHEN f.sent_experience IS DISTINCT FROM l.sent_experience THEN 'sent_experience' END,
               CASE WHEN f.sent_reco IS DISTINCT FROM l.sent_reco THEN 'sent_reco' END,
               CASE WHEN f.sent_suggest IS DISTINCT FROM l.sent_suggest THEN 'sent_suggest' END,
               CASE WHEN f.site_id IS DISTINCT FROM l.site_id THEN 'site_id' END,
               CASE WHEN f.submitted_at IS DISTINCT FROM l.submitted_at THEN 'submitted_at' END,
               CASE WHEN f.text_experience IS DISTINCT FROM l.text_experience THEN 'text_experience' END,
               CASE WHEN f.text_reco IS DISTINCT FROM l.text_reco THEN 'text_reco' END,
               CASE WHEN f.text_suggest IS DISTINCT FROM l.text_suggest THEN 'text_suggest' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM f JOIN l USING (response_id)
