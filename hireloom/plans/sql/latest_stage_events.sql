SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY occurred_at DESC, id DESC) = 1
