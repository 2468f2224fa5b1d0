SELECT job_url, source, title, employer, location, salary, status, false AS is_new FROM jobs
UNION ALL
SELECT job_url, source, title, employer, location, salary, 'discovered', true FROM @new_listings
