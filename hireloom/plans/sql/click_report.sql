WITH clicks AS MATERIALIZED (
    SELECT * FROM unnest([true, false]) AS modes(include_bots)
    LEFT JOIN @enriched_clicks ON include_bots OR NOT is_likely_bot
), sections AS (
    SELECT *, 'total' AS section, 'all' AS item, NULL AS title, NULL AS employer FROM clicks
    UNION ALL SELECT *, 'day', day::VARCHAR, NULL, NULL FROM clicks WHERE day IS NOT NULL
    UNION ALL SELECT clicks.*, 'job', job_id, title, employer FROM clicks JOIN jobs ON id = job_id
    UNION ALL SELECT clicks.*, 'link', link_id, title, employer FROM clicks JOIN jobs ON id = job_id
), measured AS (
    SELECT include_bots, section, item, title, employer, count(link_id) AS click_count,
        count(DISTINCT fingerprint) AS unique_opens, count(*) FILTER (is_likely_bot) AS bot_clicks,
        count(*) FILTER (NOT is_likely_bot) AS human_clicks, count(DISTINCT job_id) AS jobs_reached,
        max(clicked_at) AS last_clicked_at
    FROM sections GROUP BY ALL
)
SELECT *, if(section IN ('job', 'link'), row_number() OVER (
    PARTITION BY include_bots, section ORDER BY click_count DESC, last_clicked_at DESC, item), NULL)::INT AS rank
FROM measured QUALIFY coalesce(rank, 0) <= 20
