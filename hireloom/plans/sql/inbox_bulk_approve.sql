WITH pending AS (
    SELECT messages.id AS message_id, jobs.id AS job_id, target, received_at, jobs.id IS NOT NULL AND target != 'no_change' AS logs
    FROM @message_targets AS messages LEFT JOIN jobs ON jobs.id = matched_job_id
    WHERE processing_status = 'pending_user'
)
SELECT message_id, if(job_id IS NULL, 'skipped', 'approved') AS result, job_id, target AS stage_target,
    if(logs AND target IN ('rejected', 'withdrawn'), target, NULL) AS outcome,
    CASE WHEN outcome IS NOT NULL THEN 'closed' WHEN logs THEN target END AS to_stage,
    if(logs, floor(received_at / 1000)::BIGINT, NULL) AS occurred_at
FROM pending
