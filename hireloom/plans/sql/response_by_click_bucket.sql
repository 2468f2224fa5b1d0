WITH buckets(bucket, fewest, most) AS (
    VALUES ('0', 0, 0), ('1', 1, 1), ('2_5', 2, 5), ('6_20', 6, 20), ('21_50', 21, 50), ('51_plus', 51, 1e18)
), opened AS (
    SELECT job_id, has_response, count(*) FILTER (NOT is_likely_bot) AS opens
    FROM @applications LEFT JOIN @enriched_clicks USING (job_id) GROUP BY ALL
)
SELECT bucket, count(job_id) AS applications, count(*) FILTER (has_response) AS responded,
    coalesce(sum(opens), 0)::BIGINT AS human_clicks, if(applications = 0, 0, 100 * responded / applications) AS response_rate
FROM buckets LEFT JOIN opened ON opens BETWEEN fewest AND most GROUP BY bucket
