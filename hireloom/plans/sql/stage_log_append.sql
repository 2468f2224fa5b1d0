WITH RECURSIVE asked AS MATERIALIZED (
    FROM @accepted_stage_requests
), replay(job_id, turn, latest_at, from_stage) AS (
    SELECT jobs.id, 1::BIGINT, occurred_at, to_stage FROM jobs LEFT JOIN @latest_stage_events ON application_id = jobs.id
    UNION ALL
    SELECT job_id, turn + 1, greatest(latest_at, happened),
        CASE WHEN happened < latest_at THEN from_stage ELSE coalesce(nullif(target, 'no_change'), from_stage, 'applied') END
    FROM replay JOIN asked USING (job_id, turn)
)
SELECT seq, job_id, happened AS occurred_at, from_stage,
    coalesce(nullif(target, 'no_change'), from_stage, 'applied') AS to_stage,
    coalesce(body ->> '$.metadata.eventLabel', to_stage) AS title, body ->> '$.metadata.groupId' AS group_id,
    new_outcome AS outcome
FROM replay JOIN asked USING (job_id, turn)
