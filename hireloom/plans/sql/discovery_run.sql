WITH waiting AS MATERIALIZED (
    SELECT NULL AS id, job_url, source, title, employer, job_description, salary, true AS is_new
    FROM @listing_union ANTI JOIN jobs USING (job_url)
    WHERE @target_verdict = 'kept'
    QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seq, pos) = 1
    UNION ALL
    SELECT id, job_url, source, title, employer, job_description, salary, false
    FROM @timed_jobs WHERE status = 'discovered' AND known_score IS NULL
), employers AS (
    SELECT employer AS name FROM waiting
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, job_url)::INT AS place FROM @scores_of_waiting
)
SELECT job_url, source, title, employer, is_new, score, status, coalesce(best, 0) AS sponsor_match_score,
    if(place <= 10 AND score >= 50, place, NULL) AS pick
FROM ranked LEFT JOIN (SELECT employer, max(score) AS best FROM @sponsors_of_employers GROUP BY employer) USING (employer)
