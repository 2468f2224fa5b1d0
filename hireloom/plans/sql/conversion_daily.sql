WITH days AS (SELECT DATE '2025-06-01' + range::INT AS day FROM range(30))
SELECT day, count(*) FILTER (applied_day = day) AS applications, count(job_id) AS rolling_applied,
    count(*) FILTER (has_response) AS rolling_converted,
    if(rolling_applied = 0, 0, 100 * rolling_converted / rolling_applied) AS conversion_rate
FROM days LEFT JOIN @applications ON applied_day BETWEEN greatest(day - 6, DATE '2025-06-01') AND day
GROUP BY day
