SELECT seq, job_id, logged_text, body, body ->> 'toStage' AS target, body ->> 'outcome' AS new_outcome,
    coalesce(try_cast(body ->> 'occurredAt' AS BIGINT), floor(epoch(logged_at))::BIGINT) AS happened,
    target != 'no_change' AND (body ->> '$.metadata.eventType') IS DISTINCT FROM 'note' AS is_move,
    row_number() OVER (PARTITION BY job_id ORDER BY seq) AS turn
FROM @requests JOIN @stage_request_validation USING (seq) WHERE verdict = 'ok'
