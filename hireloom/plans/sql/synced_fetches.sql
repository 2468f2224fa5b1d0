-- The relevant fetches, each with the state its message has at that moment; null state means an error.
WITH fetches AS (
    SELECT seq, provider, account_key, external_message_id, sync_run_id, from_address, subject, received_at,
        if(router IS NULL, NULL, {'status': processing_status, 'job': matched_job_id, 'confidence': match_confidence,
            'type': message_type, 'is_new': true, 'event': if(processing_status = 'auto_linked', to_stage, NULL)}) AS decision
    FROM mail_fetches JOIN @mail_relevance_filter USING (seq) LEFT JOIN @mail_route_decisions USING (seq)
), stored AS (
    SELECT provider, account_key, external_message_id, {'status': processing_status, 'job': matched_job_id,
        'confidence': match_confidence, 'type': message_type, 'is_new': false, 'event': NULL::VARCHAR} AS known
    FROM inbox_messages
)
SELECT *, coalesce(known, first_value(decision IGNORE NULLS) OVER (
    PARTITION BY provider, account_key, external_message_id ORDER BY seq)) AS state
FROM fetches LEFT JOIN stored USING (provider, account_key, external_message_id)
