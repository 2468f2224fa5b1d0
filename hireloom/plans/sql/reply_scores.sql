-- Method and score of each model reply. DuckDB accepts trailing commas, which strict JSON does not.
WITH replies AS (
    SELECT DISTINCT seq, target_id AS job_id, regexp_extract(payload, '(?s)\{.*\}') AS braced,
        if(json_valid(braced) AND NOT regexp_matches(regexp_replace(braced, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[}\]]'),
           braced, NULL) AS reply,
        try_cast(regexp_extract(payload, '(?i)score["'']?\s*[:=]\s*(\d+(\.\d+)?)', 1) AS DOUBLE) AS stated
    FROM app_log WHERE kind = 'score'
), numbers AS (
    SELECT *, CASE WHEN reply IS NULL THEN stated
        WHEN json_type(reply, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (reply ->> 'score')::DOUBLE END AS number
    FROM replies
)
SELECT seq, job_id, CASE WHEN reply IS NOT NULL THEN 'json' WHEN stated IS NOT NULL THEN 'repaired' ELSE 'failed' END AS method,
    if(number IS NULL, NULL, least(greatest(floor(number + 0.5), 0), 100))::INT AS score
FROM numbers
