WITH dated AS (
    SELECT window_days, job_id, has_response, applied_day - (DATE '2025-06-30' - window_days) AS day_no
    FROM unnest([7, 14, 30, 90]) AS periods(window_days) LEFT JOIN @applications ON true
), measured AS (
    SELECT window_days, count(job_id) AS applications, count(*) FILTER (has_response) AS converted,
        count(*) FILTER (day_no BETWEEN 1 AND window_days) AS in_window,
        count(*) FILTER (day_no BETWEEN 1 AND window_days // 2) / (window_days // 2) AS earlier,
        count(*) FILTER (day_no BETWEEN window_days // 2 + 1 AND window_days) / (window_days - window_days // 2) AS later
    FROM dated GROUP BY window_days
)
SELECT window_days, applications, converted, if(applications = 0, 0, 100 * converted / applications) AS conversion_rate,
    in_window, in_window / window_days AS per_day, if(earlier = 0, NULL, 100 * (later - earlier) / earlier) AS trend_pct,
    CASE WHEN round(trend_pct, 9) > 5 OR trend_pct IS NULL AND in_window > 0 THEN 'up'
         WHEN round(trend_pct, 9) < -5 THEN 'down' ELSE 'neutral' END AS trend
FROM measured
