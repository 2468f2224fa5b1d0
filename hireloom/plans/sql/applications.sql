SELECT id AS job_id, source, applied::DATE AS applied_day,
    id IN (SELECT application_id FROM stage_events WHERE to_stage IN
        ('recruiter_screen', 'assessment', 'hiring_manager_screen', 'technical_interview', 'onsite', 'offer')) AS has_response
FROM @timed_jobs WHERE status IN ('applied', 'in_progress') AND applied_at != ''
