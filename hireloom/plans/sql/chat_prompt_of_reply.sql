WITH found AS (
    SELECT id, thread_id,
        (SELECT id FROM chat_messages WHERE id = reply.parent_message_id AND role = 'user') AS parent,
        (SELECT last(id ORDER BY created_at, id) FROM chat_messages
         WHERE thread_id = reply.thread_id AND role = 'user' AND [created_at, id] < [reply.created_at, reply.id]) AS earlier
    FROM chat_messages AS reply WHERE role = 'assistant'
)
SELECT id AS message_id, thread_id, coalesce(parent, earlier) AS prompt_id,
    CASE WHEN parent IS NOT NULL THEN 'parent' WHEN earlier IS NOT NULL THEN 'earlier' ELSE 'none' END AS basis
FROM found
