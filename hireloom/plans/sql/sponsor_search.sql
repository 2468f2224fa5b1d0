WITH employers AS (SELECT employer AS name FROM jobs)
SELECT *, CASE WHEN score >= 90 THEN 90 WHEN score >= 70 THEN 70 ELSE 50 END AS band
FROM @sponsors_of_employers WHERE rank <= 10
