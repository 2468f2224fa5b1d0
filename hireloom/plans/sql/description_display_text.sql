WITH plain AS (
    SELECT id, replace(CASE WHEN coalesce(job_description, '') = '' THEN 'No description available.'
        WHEN job_description LIKE '%<%' AND job_description LIKE '%>%'
            THEN trim(regexp_replace(regexp_replace(job_description, '<[^>]*>', ' ', 'g'), @space_run, ' ', 'g'))
        ELSE job_description END, chr(13) || chr(10), chr(10)) AS text
    FROM jobs
)
SELECT id AS job_id, if(contains(text, chr(10)), text, replace(text, '\n', chr(10))) AS display_text FROM plain
