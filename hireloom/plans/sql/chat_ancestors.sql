WITH RECURSIVE walk(message_id, thread_id, path, pointer) AS (
    SELECT id, thread_id, [id], parent_message_id FROM chat_messages
    UNION ALL
    SELECT message_id, walk.thread_id, [id] || path, parent_message_id
    FROM walk JOIN chat_messages ON id = pointer WHERE NOT list_contains(path, id)
)
SELECT message_id, thread_id, path[1] AS top_id, len(path)::INT AS depth, pointer IS NULL AS is_rooted, path
FROM walk WHERE pointer IS NULL OR list_contains(path, pointer) OR pointer NOT IN (SELECT id FROM chat_messages)
