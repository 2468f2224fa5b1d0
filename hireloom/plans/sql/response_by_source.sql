WITH boards AS (
    SELECT source, count(*) AS applied, count(*) FILTER (has_response) AS responded,
        100 * responded / applied AS response_rate, applied >= 5 AS is_shown
    FROM @applications GROUP BY source
)
SELECT *,
    if(is_shown, row_number() OVER (PARTITION BY is_shown ORDER BY response_rate DESC, applied DESC, source), NULL)::INT AS rank,
    (SELECT 100 * sum(responded) / sum(applied) FROM boards) AS overall_rate
FROM boards
