SELECT name,
    CASE WHEN uses = 1 THEN '1' WHEN uses <= 5 THEN '2_5' WHEN uses <= 20 THEN '6_20' WHEN uses <= 100 THEN '21_100'
         ELSE '101_plus' END AS bucket,
    count(*) AS users, sum(uses)::BIGINT AS events
FROM (SELECT name, actor, count(*) AS uses FROM @product_event_clean GROUP BY ALL) GROUP BY ALL
