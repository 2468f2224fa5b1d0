WITH RECURSIVE asked AS MATERIALIZED (
    FROM @accepted_stage_requests
), replay(job_id, requests, last_seq, status, outcome, closed_at, applied_at) AS (
    SELECT id, 0::BIGINT, NULL::BIGINT, status, outcome, closed_at, applied_at FROM jobs
    UNION ALL
    SELECT asked.job_id, turn, seq,
        CASE WHEN NOT is_move THEN status WHEN target = 'applied' THEN 'applied' ELSE 'in_progress' END,
        coalesce(new_outcome, outcome),
        if(new_outcome IS NOT NULL OR is_move AND target = 'closed', happened, closed_at),
        if(is_move AND target = 'applied' AND coalesce(applied_at, '') = '', logged_text, applied_at)
    FROM replay JOIN asked ON asked.job_id = replay.job_id AND turn = requests + 1
)
SELECT * FROM replay WHERE requests > 0 QUALIFY requests = max(requests) OVER (PARTITION BY job_id)
