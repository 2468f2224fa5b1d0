SELECT id AS message_id, thread_id, role, status, created_at,
    row_number() OVER (PARTITION BY thread_id ORDER BY created_at, id) AS position, ceil(position / 200)::BIGINT AS page
FROM chat_messages
