WITH measured AS (
    SELECT id, links.job_id, token, updated_at, destination_url, count(link_id) AS click_count,
        count(DISTINCT fingerprint) AS unique_opens, count(*) FILTER (is_likely_bot) AS bot_clicks,
        count(*) FILTER (NOT is_likely_bot) AS human_clicks, max(clicked_at) AS last_clicked_at
    FROM tracer_links AS links
    LEFT JOIN @enriched_clicks ON link_id = id AND day BETWEEN DATE '2025-02-01' AND DATE '2025-06-15'
    GROUP BY ALL
)
SELECT id AS link_id, * EXCLUDE (id, updated_at, destination_url),
    row_number() OVER (PARTITION BY job_id ORDER BY click_count DESC, last_clicked_at DESC, updated_at DESC, id)::INT AS rank,
    row_number() OVER (PARTITION BY job_id ORDER BY click_count = 0, last_clicked_at DESC, unique_opens DESC,
        human_clicks DESC, if(click_count = 0, destination_url, ''), id)::INT AS recent_rank
FROM measured
