WITH typed AS (
    SELECT *, floor(number['salary_min'] + 0.5)::BIGINT AS low, floor(number['salary_max'] + 0.5)::BIGINT AS high
    FROM @feed_items WHERE feed = 'adzuna'
)
SELECT seq, run_id, 'adzuna' AS source, loose['id'] AS source_job_id, loose['redirect_url'] AS job_url,
    coalesce(loose['title'], 'Unknown Title') AS title,
    coalesce(loose['company.display_name'], 'Unknown Employer') AS employer,
    loose['location.display_name'] AS location,
    CASE WHEN high IS NULL THEN low || '+' ELSE concat_ws('-', low, high) END AS salary,
    loose['description'] AS job_description,
    nullif(concat_ws(' / ', loose['contract_type'], loose['contract_time']), '') AS job_type,
    loose['created'] AS date_posted
FROM typed WHERE job_url IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY run_id, coalesce(source_job_id, job_url))
