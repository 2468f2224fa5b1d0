WITH RECURSIVE asked AS MATERIALIZED (
    SELECT target_id AS id, name, if(name = 'stage_edit', body, NULL) AS edit,
        row_number() OVER (PARTITION BY target_id ORDER BY seq) AS turn
    FROM @requests
    WHERE name = 'stage_delete' OR name = 'stage_edit' AND body IS NOT NULL
        AND (NOT json_exists(body, '$.toStage') OR (body ->> 'toStage') IN ('applied', 'recruiter_screen', 'assessment',
            'hiring_manager_screen', 'technical_interview', 'onsite', 'offer', 'closed'))
        AND coalesce(json_type(body, '$.occurredAt'), 'BIGINT') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(body, '$.metadata'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(body ->> 'outcome', 'ghosted')
            IN ('offer_accepted', 'offer_declined', 'rejected', 'withdrawn', 'no_response', 'ghosted')
), replay(id, turn, application_id, deleted, to_stage, occurred_at, metadata, outcome) AS (
    SELECT id, 1::BIGINT, application_id, false, to_stage, occurred_at, metadata, outcome FROM stage_events
    UNION ALL
    SELECT id, turn + 1, application_id, deleted OR name = 'stage_delete', coalesce(edit ->> 'toStage', to_stage),
        coalesce((edit ->> 'occurredAt')::BIGINT, occurred_at), coalesce(edit ->> 'metadata', metadata),
        CASE WHEN json_exists(edit, '$.outcome') THEN edit ->> 'outcome'
             WHEN (edit ->> 'toStage') NOT IN ('offer', 'closed') THEN NULL ELSE outcome END
    FROM replay JOIN asked USING (id, turn)
), corrected AS MATERIALIZED (
    SELECT * FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY id)
), states AS (
    WITH stage_events AS (FROM corrected WHERE NOT deleted) FROM @stage_state_recompute
)
SELECT id AS event_id, application_id AS job_id, deleted, if(deleted, NULL, to_stage) AS to_stage,
    if(deleted, NULL, occurred_at) AS occurred_at, if(deleted, NULL, corrected.outcome) AS outcome,
    coalesce(status, 'discovered') AS job_status, states.outcome AS job_outcome, closed_at AS job_closed_at
FROM corrected LEFT JOIN states ON states.job_id = application_id
WHERE turn > 1 AND application_id IN (SELECT id FROM jobs)
