WITH employers AS (SELECT employer AS name FROM jobs)
SELECT employer, provider_id, organisation_name, score FROM @sponsors_of_employers WHERE score >= 80
