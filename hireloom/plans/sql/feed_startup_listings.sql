WITH typed AS (
    SELECT *, list_filter(list_transform(string_split(plain['disciplines'], '|'), lambda piece: trim(piece, @white_space)),
        lambda piece: piece != '') AS pieces
    FROM @feed_items WHERE feed = 'startup'
)
SELECT seq, run_id, 'startupjobs' AS source, plain['jobUrl'] AS job_url,
    coalesce(plain['title'], 'Unknown Title') AS title, coalesce(plain['employer'], 'Unknown Employer') AS employer,
    plain['location'] AS location, plain['salary'] AS salary, plain['jobDescription'] AS job_description,
    if(len(pieces) > 1, pieces[-1], NULL) AS job_type, coalesce(plain['applicationLink'], job_url) AS application_link,
    location ILIKE '%remote%' AS is_remote
FROM typed WHERE job_url IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY run_id, job_url)
