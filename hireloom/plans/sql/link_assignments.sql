-- The links of all resumes; the token is given for those that are already stored.
WITH found AS (
    SELECT job_id, source_path, destination_url, arg_min(source_label, resume_id) AS first_label FROM @resume_links GROUP BY ALL
), stored AS (
    SELECT job_id, source_path, destination_url, arg_min(source_label, id) AS stored_label, arg_min(token, id) AS token
    FROM tracer_links GROUP BY ALL
)
SELECT job_id, source_path, destination_url, coalesce(stored_label, first_label) AS source_label,
    coalesce(nullif(regexp_replace(lower(strip_accents(employer)), '[^a-z]', '', 'g')[:30], ''), 'company') AS prefix,
    token IS NULL AS is_new, token
FROM found LEFT JOIN stored USING (job_id, source_path, destination_url) JOIN jobs ON id = job_id
