WITH members AS (
    SELECT seq, target_id AS id, logged_text, key, json_type(body, '$.' || key) AS type,
        if(key = 'status', body ->> key, trim(body ->> key, @white_space)) AS text
    FROM @requests, unnest(['title', 'location', 'salary', 'status', 'suitabilityScore']) AS keys(key)
    WHERE name = 'job_patch' AND body IS NOT NULL
), valid AS (
    SELECT * FROM members
    QUALIFY bool_and(CASE WHEN type IS NULL THEN true
        WHEN key = 'title' THEN type = 'VARCHAR' AND length(text) BETWEEN 1 AND 500
        WHEN key = 'status' THEN type = 'VARCHAR'
            AND text IN ('discovered', 'processing', 'ready', 'applied', 'in_progress', 'skipped', 'expired')
        WHEN key = 'suitabilityScore' THEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) BETWEEN 0 AND 100
        ELSE type = 'NULL' OR type = 'VARCHAR' AND length(text) <= 200 END) OVER (PARTITION BY seq)
), history AS (
    SELECT id, count(DISTINCT seq) AS patches, last(logged_text ORDER BY seq) AS last_logged,
        coalesce(list({'key': key, 'text': text, 'logged': logged_text} ORDER BY seq) FILTER (type IS NOT NULL), []) AS sets
    FROM valid GROUP BY id
)
SELECT id AS job_id, patches,
    ([title] || [s.text FOR s IN sets IF s.key = 'title'])[-1] AS title,
    ([location] || [s.text FOR s IN sets IF s.key = 'location'])[-1] AS location,
    ([salary] || [s.text FOR s IN sets IF s.key = 'salary'])[-1] AS salary,
    ([status] || [s.text FOR s IN sets IF s.key = 'status'])[-1] AS status,
    ([suitability_score] || [try_cast(s.text AS DOUBLE) FOR s IN sets IF s.key = 'suitabilityScore'])[-1] AS suitability_score,
    ([processed_at] || [s.logged FOR s IN sets IF s.key = 'status' AND s.text = 'processing'])[-1] AS processed_at,
    ([applied_at] || [s.logged FOR s IN sets IF s.key = 'status' AND s.text = 'applied'])[-1] AS applied_at,
    last_logged AS updated_at
FROM jobs JOIN history USING (id)
