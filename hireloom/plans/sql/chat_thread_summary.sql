WITH threads AS (
    SELECT thread_id, first(job_id ORDER BY created_at, id) AS job_id, first(thread_title ORDER BY created_at, id) AS thread_title,
        count(*) AS messages, coalesce(sum(ceil(length(content) / 4)) FILTER (role = 'user'), 0)::BIGINT AS user_tokens,
        coalesce(sum(ceil(length(content) / 4)) FILTER (role = 'assistant'), 0)::BIGINT AS assistant_tokens,
        max(created_at) AS last_message_at, last(id ORDER BY created_at, id) FILTER (role = 'assistant') AS latest_assistant_id
    FROM chat_messages GROUP BY thread_id
), ranked AS (
    SELECT threads.* EXCLUDE (thread_title), coalesce(nullif(trim(thread_title, @white_space), ''), title || ' @ ' || employer) AS name,
        row_number() OVER (PARTITION BY job_id ORDER BY last_message_at DESC, thread_id)::INT AS rank
    FROM threads JOIN jobs ON id = job_id
)
SELECT * EXCLUDE (name), name || if(count(*) OVER (PARTITION BY job_id, name) > 1,
    ' (' || row_number() OVER (PARTITION BY job_id, name ORDER BY rank) || ')', '') AS label
FROM ranked
