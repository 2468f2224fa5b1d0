WITH RECURSIVE bulk AS (
    SELECT seq, body ->> 'action' AS action, json_extract(body, '$.jobIds[*]') AS ids FROM @requests WHERE name = 'job_action'
), asked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) AS turn
    FROM (
        SELECT DISTINCT seq, action, unnest(ids) ->> '$' AS job_id FROM bulk
        WHERE action IN ('skip', 'move_to_ready', 'rescore') AND len(ids) BETWEEN 1 AND 100
            AND len([id FOR id IN ids IF json_type(id) = 'VARCHAR' AND (id ->> '$') != '']) = len(ids)
    )
), replay(job_id, turn, seq, action, status_before, status_after) AS (
    SELECT DISTINCT job_id, 0::BIGINT, NULL::BIGINT, '', '', status FROM asked LEFT JOIN jobs ON id = job_id
    UNION ALL
    SELECT asked.job_id, asked.turn, asked.seq, asked.action, status_after,
        CASE WHEN asked.action = 'skip' AND status_after IN ('discovered', 'ready') THEN 'skipped'
             WHEN asked.action = 'move_to_ready' AND status_after = 'discovered' THEN 'ready' ELSE status_after END
    FROM replay JOIN asked ON asked.job_id = replay.job_id AND asked.turn = replay.turn + 1
)
SELECT seq, job_id, action, status_before, status_after,
    CASE WHEN status_before IS NULL THEN 'not_found'
         WHEN if(action = 'rescore', status_before != 'processing', status_before != status_after) THEN 'ok'
         ELSE 'not_allowed' END AS result
FROM replay WHERE turn > 0
