SELECT * EXCLUDE (sync_run_id, processing_status),
    row_number() OVER (PARTITION BY provider, account_key ORDER BY received_at DESC, message_id)::INT AS rank
FROM @labelled_messages WHERE processing_status = 'pending_user' QUALIFY rank <= 50
