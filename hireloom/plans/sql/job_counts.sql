SELECT 'status' AS dimension, bucket, (SELECT count(*) FROM jobs WHERE status = bucket) AS job_count
FROM unnest(['discovered', 'processing', 'ready', 'applied', 'in_progress', 'skipped', 'expired']) AS statuses(bucket)
UNION ALL
SELECT 'tab', bucket, (
    SELECT count(*) FROM jobs
    WHERE bucket = 'all' OR closed_at IS NULL AND (status = bucket OR status = 'processing' AND bucket != 'applied'))
FROM unnest(['ready', 'discovered', 'applied', 'all']) AS tabs(bucket)
