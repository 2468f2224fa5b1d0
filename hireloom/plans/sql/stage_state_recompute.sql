WITH latest AS (
    SELECT application_id AS job_id, id AS event_id, to_stage AS stage, occurred_at,
        if(json_valid(metadata), metadata, NULL) -> 'reasonCode' AS reason,
        CASE WHEN outcome IS NOT NULL THEN outcome WHEN stage = 'offer' THEN 'offer_accepted'
             WHEN stage = 'closed' AND json_type(reason) = 'VARCHAR' AND (reason ->> '$') != '' THEN 'rejected' END AS result
    FROM @latest_stage_events
)
SELECT job_id, event_id, stage, if(stage = 'applied', 'applied', 'in_progress') AS status,
    CASE WHEN result IS NOT NULL THEN result WHEN stage = 'closed' THEN jobs.outcome END AS outcome,
    if(stage = 'closed' OR result IS NOT NULL, occurred_at, NULL) AS closed_at
FROM latest JOIN jobs ON id = job_id
