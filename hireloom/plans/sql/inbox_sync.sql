WITH touched AS (
    SELECT provider, account_key, external_message_id, sync_run_id, from_address, subject, received_at,
        state.status AS processing_status, state.job AS matched_job_id, state.confidence AS match_confidence,
        state.type AS message_type, state.is_new AS is_new, state.event AS event_stage
    FROM @synced_fetches WHERE state IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY provider, account_key, external_message_id)
)
FROM touched
UNION ALL
SELECT provider, account_key, external_message_id, sync_run_id, from_address, subject, received_at, processing_status,
    matched_job_id, match_confidence, message_type, false, NULL
FROM inbox_messages ANTI JOIN touched USING (provider, account_key, external_message_id)
