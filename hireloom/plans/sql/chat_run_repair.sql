SELECT id AS message_id, thread_id, if(repaired, 'failed', 'running') AS run_status,
    if(repaired AND run_error_code IS NULL, 'CONFLICT', run_error_code) AS run_error_code, repaired
FROM (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY run_started_at DESC NULLS LAST, id DESC) > 1 AS repaired
    FROM chat_messages WHERE run_status = 'running'
)
