SELECT * FROM @product_events
QUALIFY coalesce(epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (
    PARTITION BY actor, name, clean_payload ORDER BY logged_at, seq) >= 3000000, true)
