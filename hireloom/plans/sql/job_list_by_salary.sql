SELECT job_id, title, employer, status, salary_min, salary_max,
    row_number() OVER (ORDER BY salary_max DESC, salary_min DESC, id) AS rank
FROM jobs JOIN @salary_bounds ON job_id = id
WHERE status IN ('discovered', 'processing') AND closed_at IS NULL AND salary_max >= 40000 AND salary_min <= 60000
