SELECT seq, run_id, 'saramin' AS source, loose['id'] AS source_job_id, plain['url'] AS job_url,
    coalesce(nullif(one_line['position.title'], ''), 'Unknown Title') AS title,
    coalesce(nullif(one_line['company.detail.name'], ''), 'Unknown Company') AS employer,
    nullif(one_line['position.location.name'], '') AS location, nullif(one_line['salary.name'], '') AS salary,
    nullif(one_line['position.job-type.name'], '') AS job_type, nullif(one_line['expiration-date'], '') AS deadline,
    CASE WHEN regexp_full_match(item ->> 'posting-timestamp', '\d+') AND number['posting-timestamp'] > 0
        THEN strftime(epoch_ms(1000 * number['posting-timestamp']::BIGINT), '%Y-%m-%d') END AS date_posted
FROM @feed_items WHERE feed = 'saramin' AND job_url IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY run_id, job_url)
