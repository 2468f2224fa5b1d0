SELECT link_id, job_id, clicked_at, request_id, is_likely_bot, ip_hash, fingerprint FROM @enriched_clicks
