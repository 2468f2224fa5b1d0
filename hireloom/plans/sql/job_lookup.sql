WITH keys AS (
    SELECT 'id' AS lookup_by, matched_job_id AS lookup_key FROM inbox_messages WHERE matched_job_id IS NOT NULL
    UNION SELECT 'url', url FROM crawl_pages WHERE kind = 'detail'
    UNION SELECT 'status', unnest(['applied', 'in_progress'])
), indexed AS (
    SELECT unnest(['id', 'url', 'status']) AS lookup_by, unnest([id, job_url, status]) AS lookup_key, * FROM jobs
)
SELECT lookup_by, lookup_key,
    row_number() OVER (PARTITION BY lookup_by, lookup_key ORDER BY discovered_at DESC, id) AS rank,
    id IS NOT NULL AS found, id AS job_id, title, employer, job_url, status, outcome, closed_at
FROM keys LEFT JOIN indexed USING (lookup_by, lookup_key)
