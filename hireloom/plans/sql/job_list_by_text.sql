WITH kept AS (
    -- An ICU sort key holds the letters first; accents and case follow after the byte 01.
    SELECT *, [regexp_extract(icu_sort_key(text, 'en'), '^((?:..)*?)01', 1) FOR text IN [title, employer]] AS keys
    FROM @timed_jobs
    WHERE closed_at IS NULL AND source = 'linkedin'
        AND concat_ws(' ', title, employer, location, source, status, job_type, job_function) ILIKE '%engineer%'
)
SELECT id AS job_id, title, employer,
    row_number() OVER (ORDER BY keys[1], id) AS title_rank,
    row_number() OVER (ORDER BY keys[2], id) AS employer_rank,
    row_number() OVER (ORDER BY known_score DESC NULLS LAST, id) AS score_rank,
    row_number() OVER (ORDER BY discovered DESC NULLS LAST, id) AS recent_rank
FROM kept
