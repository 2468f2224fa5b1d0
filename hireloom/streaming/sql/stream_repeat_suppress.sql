SELECT * FROM @product_events
QUALIFY coalesce(abs(epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (
    PARTITION BY actor, name, clean_payload ORDER BY seq)) >= 3000000, true)
