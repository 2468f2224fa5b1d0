SELECT day, count(*) AS click_count, count(*) FILTER (is_likely_bot) AS bot_clicks,
    count(*) FILTER (NOT is_likely_bot) AS human_clicks, count(DISTINCT fingerprint) AS unique_opens
FROM @enriched_clicks GROUP BY day
