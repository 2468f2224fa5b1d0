SELECT jobs.id AS job_id, title, employer, count(DISTINCT links.id) AS links, count(link_id) AS click_count,
    count(DISTINCT link_id || fingerprint) AS unique_opens, count(*) FILTER (is_likely_bot) AS bot_clicks,
    count(*) FILTER (NOT is_likely_bot) AS human_clicks, max(clicked_at) AS last_clicked_at
FROM jobs JOIN tracer_links AS links ON links.job_id = jobs.id LEFT JOIN @enriched_clicks ON link_id = links.id
GROUP BY ALL
