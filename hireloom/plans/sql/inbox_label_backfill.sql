SELECT id AS message_id,
    coalesce(match_confidence, try_cast(round(relevance_llm_score) AS INT), 0) AS match_confidence,
    CASE WHEN classification_label ILIKE '%interview%' THEN 'interview' WHEN classification_label ILIKE '%offer%' THEN 'offer'
         WHEN classification_label ILIKE '%reject%' THEN 'rejection'
         WHEN lower(classification_label) IN ('false positive', 'did not apply - inbound request') THEN 'other'
         ELSE 'update' END AS message_type,
    CASE WHEN review_status = 'approved' THEN 'manual_linked'
         WHEN review_status IN ('pending_review', 'no_reliable_match') THEN 'pending_user' ELSE 'ignored' END AS processing_status
FROM inbox_messages WHERE review_status IS NOT NULL
