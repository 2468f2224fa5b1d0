SELECT * EXCLUDE (day) FROM @enriched_clicks
