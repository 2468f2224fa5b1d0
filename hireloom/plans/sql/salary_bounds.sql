WITH read AS (
    SELECT id, list_filter([salary_min_amount, salary_max_amount], lambda amount: isfinite(amount)) AS amounts,
        replace(lower(salary), ',', '') AS text,
        [round(1000 * n::DOUBLE) FOR n IN regexp_extract_all(text, '(\d+(\.\d+)?)[\s\p{Z}]*k\b', 1)]
            || [round(n::DOUBLE) FOR n IN regexp_extract_all(text, '\d{4,6}(\.\d+)?')] AS mentioned
    FROM jobs
)
SELECT id AS job_id, coalesce(amounts[1], list_min(mentioned)) AS salary_min,
    coalesce(amounts[-1], list_max(mentioned)) AS salary_max,
    CASE WHEN len(amounts) > 0 THEN 'amounts' WHEN len(mentioned) > 0 THEN 'text' ELSE 'none' END AS basis
FROM read
