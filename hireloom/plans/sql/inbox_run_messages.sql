SELECT * EXCLUDE (processing_status),
    row_number() OVER (PARTITION BY provider, account_key, sync_run_id ORDER BY received_at DESC, message_id)::INT AS rank
FROM @labelled_messages WHERE sync_run_id IS NOT NULL QUALIFY rank <= 300
