WITH typed AS (
    SELECT *, list_transform([number['min_salary'], number['max_salary']],
        lambda amount: if(amount > 0, regexp_replace(format('{:,.3f}', amount), '\.?0*$', ''), NULL)) AS pounds
    FROM @feed_items WHERE feed = 'ukvisa'
)
SELECT seq, run_id, 'ukvisajobs' AS source, plain['id'] AS source_job_id, plain['job_link'] AS job_url,
    coalesce(plain['title'], 'Unknown Title') AS title, coalesce(plain['company_name'], 'Unknown Employer') AS employer,
    plain['city'] AS location,
    '£' || coalesce(pounds[1] || '-', '') || pounds[2] || coalesce(' / ' || plain['salary_interval'], '') AS salary,
    coalesce(plain['description'], 'Visa sponsorship info: ' || nullif(concat_ws(', ',
        if(lower(plain['visa_acceptance']) = 'yes', 'Visa acceptance: Yes', NULL),
        if(lower(plain['applicants_outside_uk']) = 'yes', 'Accepts applicants outside UK', NULL),
        if(lower(plain['likely_to_sponsor']) = 'yes', 'Likely to sponsor', NULL),
        if(lower(plain['definitely_sponsored']) = 'yes', 'Definitely sponsored', NULL),
        if(lower(plain['new_entrant']) = 'yes', 'New entrant friendly', NULL),
        if(lower(plain['student_graduate']) = 'yes', 'Student/Graduate friendly', NULL)), '')) AS job_description,
    plain['job_type'] AS job_type
FROM typed WHERE job_url IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY run_id, coalesce(source_job_id, job_url))
