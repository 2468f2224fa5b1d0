WITH replies AS (
    SELECT seq, router.is_relevant, jobs.id AS job_id,
        if(isnan(router.confidence), 0, least(greatest(floor(router.confidence + 0.5), 0), 100))::INT AS match_confidence,
        CASE WHEN router.stage_target IN ('applied', 'recruiter_screen') THEN 'update'
             WHEN router.stage_target IN ('assessment', 'hiring_manager_screen', 'technical_interview', 'onsite') THEN 'interview'
             WHEN router.stage_target = 'offer' THEN 'offer'
             WHEN router.stage_target IN ('rejected', 'withdrawn', 'closed') THEN 'rejection' ELSE 'other' END AS message_type,
        if(message_type = 'other', 'no_change', router.stage_target) AS stage_target
    FROM mail_fetches LEFT JOIN jobs ON jobs.id = router.job_id AND status IN ('applied', 'in_progress', 'processing')
    WHERE router IS NOT NULL
)
SELECT seq, match_confidence,
    CASE WHEN job_id IS NOT NULL AND match_confidence >= 95 THEN 'auto_linked'
         WHEN match_confidence >= 50 OR is_relevant THEN 'pending_user' ELSE 'ignored' END AS processing_status,
    if(match_confidence >= 50, job_id, NULL) AS matched_job_id, stage_target, message_type,
    CASE message_type WHEN 'other' THEN NULL WHEN 'rejection' THEN 'closed' ELSE stage_target END AS to_stage,
    if(stage_target IN ('rejected', 'withdrawn'), stage_target, NULL) AS outcome
FROM replies
