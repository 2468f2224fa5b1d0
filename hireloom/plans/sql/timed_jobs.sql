-- Jobs with their text times as instants and NaN scores as null.
SELECT * EXCLUDE (instants), instants[1] AS discovered, instants[2] AS applied, instants[3] AS updated,
    if(isnan(suitability_score), NULL, suitability_score) AS known_score
FROM (
    SELECT *, [if(regexp_full_match(text, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}Z| \d\d:\d\d:\d\d)'),
                  try_strptime(text, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%d %H:%M:%S']), NULL)
               FOR text IN [discovered_at, applied_at, updated_at]] AS instants
    FROM jobs
)
