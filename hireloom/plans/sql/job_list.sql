SELECT job_id, source, title, employer, location, status, suitability_score, 'unknown' AS sponsor_category, salary_min,
    salary_max, discovered_at, row_number() OVER (ORDER BY discovered DESC NULLS LAST, id) AS rank
FROM @timed_jobs JOIN @salary_bounds ON job_id = id WHERE closed_at IS NULL
