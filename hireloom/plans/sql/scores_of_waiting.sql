-- Scores the rows of the enclosing statement's table "waiting".
WITH answers AS (
    SELECT job_id AS id, if(method = 'json', score, NULL) AS answer FROM @reply_scores
    QUALIFY seq = max(seq) OVER (PARTITION BY job_id)
)
SELECT *, if(answer IS NULL, 'keywords', 'model') AS method, coalesce(trim(salary, @white_space), '') = '' AS penalised,
    greatest(least(coalesce(answer, 50 + 5 * hits[1] - 10 * hits[2]), 100) - if(penalised, 10, 0), 0) AS score,
    if(score < 40, 'skipped', 'discovered') AS status
FROM (SELECT *, @keyword_hits AS hits FROM waiting) LEFT JOIN answers USING (id)
