SELECT id AS job_id, @target_verdict AS verdict FROM jobs
