WITH stored AS (
    SELECT id, json_extract(if(json_valid(tailored_skills), tailored_skills, NULL), '$[*]') AS parts FROM jobs
), raw AS (
    SELECT id, place, if(json_type(part, '$.name') = 'VARCHAR', part ->> 'name', '') AS name,
        if(json_type(part, '$.keywords') = 'VARCHAR', string_split(part ->> 'keywords', ','),
           [word ->> '$' FOR word IN json_extract(part, '$.keywords[*]') IF json_type(word) = 'VARCHAR']) AS words
    FROM (SELECT id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM stored)
    WHERE json_type(part) = 'OBJECT'
    UNION ALL
    SELECT id, NULL, 'Skills', [part ->> '$' FOR part IN parts IF json_type(part) = 'VARCHAR'] FROM stored
), tidy AS (
    SELECT id, place, trim(name, @white_space) AS group_name,
        list_filter([trim(word, @white_space) FOR word IN words], lambda word: word != '') AS keywords
    FROM raw
)
SELECT id AS job_id, row_number() OVER (PARTITION BY id ORDER BY place NULLS LAST)::INT AS group_no, group_name, keywords
FROM tidy WHERE len(keywords) > 0 OR place IS NOT NULL AND group_name != ''
