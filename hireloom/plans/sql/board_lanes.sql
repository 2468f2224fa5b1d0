SELECT jobs.id AS job_id, coalesce(nullif(to_stage, 'applied'), 'recruiter_screen') AS lane, occurred_at AS latest_event_at,
    row_number() OVER (PARTITION BY lane
        ORDER BY occurred_at DESC NULLS LAST, if(occurred_at IS NULL, discovered, NULL) DESC NULLS LAST, jobs.id) AS rank,
    jobs.title, employer
FROM @timed_jobs AS jobs LEFT JOIN @latest_stage_events ON application_id = jobs.id
WHERE status = 'in_progress'
