WITH waiting AS (SELECT * FROM @timed_jobs WHERE status = 'discovered')
SELECT 'unscored' AS queue, id AS job_id, row_number() OVER (ORDER BY discovered DESC NULLS LAST, id) AS rank, suitability_score
FROM waiting WHERE known_score IS NULL
UNION ALL
SELECT 'to_process', id, row_number() OVER (ORDER BY discovered DESC NULLS LAST, id) AS rank, suitability_score
FROM waiting WHERE job_description IS NOT NULL QUALIFY rank <= 10
UNION ALL
SELECT 'shortlist', id, row_number() OVER (ORDER BY known_score DESC, id) AS rank, suitability_score
FROM waiting WHERE known_score >= 50 QUALIFY rank <= 10
