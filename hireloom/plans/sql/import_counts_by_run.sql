WITH offers AS (
    SELECT run_id,
        row_number() OVER (PARTITION BY job_url ORDER BY seq, pos) = 1 AND job_url NOT IN (SELECT job_url FROM jobs) AS is_new
    FROM @listing_union
), runs AS (
    SELECT run_id, min(fetched_at) AS started_at, count(*) AS records FROM feed_records GROUP BY run_id
)
SELECT run_id, started_at, records, count(is_new) AS offered, count(*) FILTER (is_new) AS created,
    count(*) FILTER (NOT is_new) AS skipped, row_number() OVER (ORDER BY started_at DESC, run_id) AS recency
FROM runs LEFT JOIN offers USING (run_id) GROUP BY run_id, started_at, records
