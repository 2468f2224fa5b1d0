SELECT CASE WHEN grouping(job_id) = 0 THEN 'job' WHEN grouping(day) = 0 THEN 'day' ELSE 'total' END AS scope,
    coalesce(job_id, day::VARCHAR, 'all') AS item, count(*) AS click_count, count(DISTINCT fingerprint) AS unique_opens
FROM @enriched_clicks WHERE NOT is_likely_bot GROUP BY GROUPING SETS (job_id, day, ())
