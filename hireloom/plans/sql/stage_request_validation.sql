SELECT seq, target_id AS job_id, CASE
    WHEN body IS NULL THEN 'bad_json'
    WHEN coalesce(body ->> 'toStage', '') NOT IN ('no_change', 'applied', 'recruiter_screen', 'assessment',
        'hiring_manager_screen', 'technical_interview', 'onsite', 'offer', 'closed') THEN 'bad_stage'
    WHEN NOT regexp_full_match((body -> 'occurredAt')::VARCHAR, 'null|-?\d+(\.0)?') THEN 'bad_time'
    WHEN json_type(body, '$.metadata') NOT IN ('NULL', 'OBJECT') OR NOT list_bool_and([CASE
            WHEN key = 'actor' THEN coalesce(body ->> '$.metadata.actor', '') IN ('system', 'user')
            WHEN key = 'eventType' THEN coalesce(body ->> '$.metadata.eventType', 'note') IN ('interview_log', 'status_update', 'note')
            WHEN key IN ('note', 'groupId', 'groupLabel', 'eventLabel', 'externalUrl', 'reasonCode')
                THEN json_type(body, '$.metadata.' || key) IN ('NULL', 'VARCHAR')
            ELSE false END FOR key IN json_keys(body, '$.metadata')]) THEN 'bad_metadata'
    WHEN (body ->> 'outcome') NOT IN ('offer_accepted', 'offer_declined', 'rejected', 'withdrawn', 'no_response', 'ghosted')
        THEN 'bad_outcome'
    WHEN target_id IN (SELECT id FROM jobs) THEN 'ok' ELSE 'not_found' END AS verdict
FROM @requests WHERE name = 'stage_log'
