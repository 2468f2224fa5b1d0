SELECT id AS job_id, employer, coalesce(best, 0) AS sponsor_match_score, names AS sponsor_names,
    CASE WHEN best >= 95 THEN 'confirmed' WHEN best >= 80 THEN 'potential' ELSE 'not_found' END AS category
FROM jobs LEFT JOIN (
    SELECT employer, max(score) AS best,
        list(organisation_name ORDER BY rank)[:if(count(*) FILTER (score = 100) >= 2, 2, 1)] AS names
    FROM @sponsor_search GROUP BY employer
) USING (employer)
