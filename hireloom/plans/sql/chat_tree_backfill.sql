WITH chained AS (
    SELECT * REPLACE (coalesce(parent_message_id, (
        SELECT id FROM chat_messages WHERE thread_id = own.thread_id AND created_at < own.created_at
        ORDER BY created_at DESC, id DESC LIMIT 1)) AS parent_message_id)
    FROM chat_messages AS own
), relinked AS (
    SELECT * REPLACE (if(replaces_message_id IS NULL, parent_message_id,
        (SELECT parent_message_id FROM chained WHERE id = own.replaces_message_id)) AS parent_message_id)
    FROM chained AS own
)
SELECT id AS message_id, thread_id, parent_message_id,
    coalesce((SELECT id FROM relinked WHERE parent_message_id = own.id ORDER BY created_at DESC, id DESC LIMIT 1),
        active_child_id) AS active_child_id
FROM relinked AS own
