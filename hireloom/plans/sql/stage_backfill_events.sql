WITH stored_jobs AS (
    FROM @timed_jobs
), applied_events AS (
    SELECT 'backfill-applied-' || id AS event_id, id AS job_id, 'Applied' AS title, NULL::VARCHAR AS from_stage,
        'applied' AS to_stage, floor(epoch(applied))::BIGINT AS occurred_at, NULL::VARCHAR AS outcome
    FROM stored_jobs WHERE applied IS NOT NULL AND id NOT IN (SELECT application_id FROM stage_events WHERE to_stage = 'applied')
), so_far AS (
    SELECT job_id, last(to_stage ORDER BY occurred_at, event_id) AS stage
    FROM (SELECT event_id, job_id, to_stage, occurred_at FROM applied_events
          UNION ALL SELECT id, application_id, to_stage, occurred_at FROM stage_events)
    GROUP BY job_id
)
FROM applied_events
UNION ALL
SELECT 'backfill-closed-' || id, id, 'Closed', stage, 'closed',
    coalesce(closed_at, floor(epoch(coalesce(applied, updated, discovered, TIMESTAMP '2025-07-01')))::BIGINT), outcome
FROM stored_jobs LEFT JOIN so_far ON job_id = id
WHERE outcome IS NOT NULL AND id NOT IN (SELECT application_id FROM stage_events WHERE to_stage = 'closed')
