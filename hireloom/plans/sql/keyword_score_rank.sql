SELECT id AS job_id, hits[1] AS good_hits, hits[2] AS bad_hits,
    least(greatest(50 + 5 * good_hits - 10 * bad_hits, 0), 100) AS score,
    row_number() OVER (ORDER BY score DESC, id) AS rank
FROM (SELECT id, @keyword_hits AS hits FROM jobs)
