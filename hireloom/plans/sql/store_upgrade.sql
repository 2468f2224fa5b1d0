WITH logs AS (
    SELECT job_id AS id, sum(is_added)::BIGINT AS added,
        last({'stage': to_stage, 'time': occurred_at, 'outcome': outcome} ORDER BY occurred_at, event_id) AS latest
    FROM (SELECT event_id, job_id, to_stage, occurred_at, outcome, 1 AS is_added FROM @stage_backfill_events
          UNION ALL SELECT id, application_id, to_stage, occurred_at, outcome, 0 FROM stage_events)
    GROUP BY job_id
), paired AS (
    SELECT *, status IN ('applied', 'in_progress') AND latest.stage = 'closed' AS has_ended FROM jobs LEFT JOIN logs USING (id)
)
SELECT id AS job_id, if(source = '', 'gradcracker', source) AS source,
    if(status = 'applied' AND latest.stage IN ('recruiter_screen', 'assessment', 'hiring_manager_screen',
        'technical_interview', 'onsite', 'offer', 'closed'), 'in_progress', status) AS status,
    if(has_ended AND latest.outcome IS NOT NULL, latest.outcome, outcome) AS outcome,
    if(has_ended, latest.time, closed_at) AS closed_at, latest.stage AS latest_stage, coalesce(added, 0) AS events_added
FROM paired
