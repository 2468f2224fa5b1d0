WITH entries AS (
    SELECT application_id AS job_id, if(group_id != '', 'group', 'event') AS kind, min(occurred_at) AS started_at,
        list(id ORDER BY occurred_at, id) AS event_ids, list(to_stage ORDER BY occurred_at, id) AS stages,
        first(title ORDER BY occurred_at, id) AS title,
        first(if(json_valid(metadata), metadata, NULL) -> 'groupLabel' ORDER BY occurred_at, id) AS stated
    FROM stage_events GROUP BY application_id, kind, if(group_id != '', group_id, id)
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY started_at, kind = 'group', event_ids[1])::INT AS entry_no, kind,
    CASE WHEN kind = 'event' THEN title
         WHEN json_type(stated) = 'VARCHAR' AND (stated ->> '$') != '' THEN stated ->> '$' ELSE 'Grouped events' END AS label,
    started_at, event_ids, stages
FROM entries
