WITH families AS (
    SELECT id, parent_message_id,
        list(id) OVER (PARTITION BY thread_id, parent_message_id, if(parent_message_id IS NULL, role, '') ORDER BY created_at, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sibling_ids,
        (max([created_at, id]) FILTER (is_active_root AND parent_message_id IS NULL) OVER (PARTITION BY thread_id))[2] AS active_root
    FROM chat_messages
)
SELECT message_id, shown.thread_id, sibling_ids,
    coalesce(list_position(sibling_ids,
        coalesce(if(families.parent_message_id IS NULL, active_root, parent.active_child_id), message_id)) - 1, 0) AS active_index
FROM @chat_active_path AS shown
JOIN families ON families.id = message_id
LEFT JOIN chat_messages AS parent ON parent.id = families.parent_message_id
WHERE len(sibling_ids) > 1
