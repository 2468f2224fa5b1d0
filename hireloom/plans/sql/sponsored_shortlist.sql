SELECT job_id, employer, category, sponsor_match_score, salary_max, suitability_score,
    row_number() OVER (PARTITION BY category ORDER BY known_score DESC NULLS LAST, job_id) AS rank
FROM @sponsor_match_jobs
JOIN @salary_bounds USING (job_id)
JOIN (SELECT id AS job_id, status, closed_at, suitability_score, known_score FROM @timed_jobs) USING (job_id)
WHERE status IN ('discovered', 'processing', 'ready') AND closed_at IS NULL AND category != 'not_found' AND salary_max >= 40000
