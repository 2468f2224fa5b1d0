SELECT device_type, ua_family, os_family, referrer_host, count(*) AS click_count FROM @enriched_clicks GROUP BY ALL
