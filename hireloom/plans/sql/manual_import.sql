WITH entered AS (
    SELECT seq, if(json_valid(payload), payload, NULL) -> 'job' AS job FROM feed_records WHERE feed = 'manual'
), rules(place, field, shortest, longest, pattern) AS (
    VALUES (1, 'title', 1, 500, ''), (2, 'employer', 1, 500, ''), (3, 'jobDescription', 1, 40000, ''),
        (4, 'jobUrl', 0, 2000, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]'),
        (5, 'applicationLink', 0, 2000, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]'),
        (6, 'location', 0, 200, ''), (7, 'salary', 0, 200, '')
), checks AS (
    SELECT *, trim(job ->> field, @white_space) AS text,
        CASE WHEN json_type(job, '$.' || field) IS NULL THEN shortest = 0
             ELSE json_type(job, '$.' || field) = 'VARCHAR' AND length(text) BETWEEN shortest AND longest
                AND regexp_matches(text, pattern) END AS passes
    FROM entered, rules
), judged AS (
    SELECT seq,
        if(any_value(json_type(job)) = 'OBJECT', arg_min(field, place) FILTER (NOT passes), 'payload') AS error,
        if(error IS NULL, list(text ORDER BY place), NULL) AS texts
    FROM checks GROUP BY seq
)
SELECT seq, error, texts[1] AS title, texts[2] AS employer, coalesce(texts[4], texts[5]) AS given_url,
    CASE WHEN error IS NOT NULL THEN 'invalid'
         WHEN given_url IN (SELECT job_url FROM jobs) THEN 'existing'
         WHEN given_url IS NOT NULL AND seq > min(seq) OVER (PARTITION BY given_url) THEN 'existing'
         ELSE 'created' END AS result
FROM judged
