WITH RECURSIVE asked AS MATERIALIZED (
    SELECT seq, target_id, name, processing_status, received_at, coalesce(body ->> 'jobId', matched_job_id) AS job,
        coalesce(body ->> 'stageTarget', target) AS stage, job IN (SELECT id FROM jobs) AS is_job,
        body IS NULL OR coalesce(body ->> 'stageTarget', 'closed') NOT IN ('no_change', 'applied', 'recruiter_screen', 'assessment',
            'hiring_manager_screen', 'technical_interview', 'onsite', 'offer', 'rejected', 'withdrawn', 'closed') AS is_invalid,
        row_number() OVER (PARTITION BY target_id ORDER BY seq) AS turn
    FROM @requests LEFT JOIN @message_targets ON id = target_id WHERE name IN ('inbox_approve', 'inbox_deny')
), replay(target_id, turn, is_pending) AS (
    SELECT target_id, turn, processing_status = 'pending_user' FROM asked WHERE turn = 1
    UNION ALL
    SELECT target_id, turn + 1, is_pending AND (is_invalid OR name = 'inbox_approve' AND is_job IS NOT TRUE)
    FROM replay JOIN asked USING (target_id, turn)
)
SELECT seq, target_id AS message_id,
    CASE WHEN is_invalid THEN 'invalid' WHEN processing_status IS NULL THEN 'not_found' WHEN NOT is_pending THEN 'conflict'
         WHEN name = 'inbox_deny' THEN 'denied' WHEN job IS NULL THEN 'no_job' WHEN NOT is_job THEN 'job_not_found'
         ELSE 'approved' END AS result,
    if(result = 'approved', job, NULL) AS job_id, if(result = 'approved', stage, NULL) AS stage_target,
    if(stage_target != 'no_change', floor(received_at / 1000)::BIGINT, NULL) AS event_at
FROM asked LEFT JOIN replay USING (target_id, turn)
