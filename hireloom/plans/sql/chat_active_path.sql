WITH RECURSIVE onward AS MATERIALIZED (
    SELECT parent.id, last(child.id ORDER BY child.id IS NOT DISTINCT FROM parent.active_child_id, child.created_at, child.id) AS next_id
    FROM chat_messages AS parent
    JOIN chat_messages AS child ON child.parent_message_id = parent.id AND child.thread_id = parent.thread_id
    GROUP BY ALL
), walk(id, step) AS (
    SELECT last(id ORDER BY is_active_root, created_at, id), 1 FROM chat_messages WHERE parent_message_id IS NULL GROUP BY thread_id
    UNION ALL
    SELECT next_id, step + 1 FROM walk JOIN onward USING (id)
), steps AS (
    FROM walk
    UNION ALL
    SELECT id, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, id) FROM chat_messages
    QUALIFY bool_and(parent_message_id IS NOT NULL) OVER (PARTITION BY thread_id)
), shown AS (
    SELECT *, role IN ('user', 'assistant') AND status != 'failed' AS is_usable FROM steps JOIN chat_messages USING (id)
)
SELECT id AS message_id, thread_id, step::INT AS step, role,
    is_usable AND sum(is_usable::INT) OVER (PARTITION BY thread_id ORDER BY step DESC) <= 40 AS in_context
FROM shown
