WITH ends AS (
    SELECT message_id AS id FROM @chat_active_path QUALIFY step = max(step) OVER (PARTITION BY thread_id)
), waiting AS (
    SELECT m.thread_id, m.job_id, if(role = 'user', id, prompt_id) AS prompt_id,
        if(role = 'user', 1, version + 1) AS version
    FROM ends JOIN chat_messages m USING (id) LEFT JOIN @chat_prompt_of_reply AS prompts ON message_id = id
    WHERE role = 'user' OR (role = 'assistant' AND status = 'failed')
), histories AS (
    SELECT message_id AS prompt_id, list(id ORDER BY place)[-40:] AS ids
    FROM (SELECT message_id, unnest(path) AS id, generate_subscripts(path, 1) AS place FROM @chat_ancestors)
    JOIN chat_messages USING (id) WHERE role IN ('user', 'assistant') AND status != 'failed' GROUP BY message_id
), judged AS (
    SELECT *, CASE WHEN job_id NOT IN (SELECT id FROM jobs) THEN 'no_job' WHEN prompt_id IS NULL THEN 'no_prompt'
        WHEN thread_id IN (SELECT thread_id FROM chat_messages WHERE run_status = 'running') THEN 'busy'
        ELSE 'ready' END AS result
    FROM waiting
)
SELECT thread_id, job_id, prompt_id, result, if(result = 'ready', version, NULL) AS version,
    CASE WHEN result = 'ready' THEN coalesce(ids, []) END AS history_ids
FROM judged LEFT JOIN histories USING (prompt_id)
