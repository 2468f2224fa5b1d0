WITH projects AS (
    SELECT resume_id, job_id, key::INT AS place, value ->> 'id' AS project_id,
        (value -> 'visible')::VARCHAR IS NOT DISTINCT FROM 'true' AS locked,
        lower(concat(value ->> 'name', ' ', value ->> 'description', ' ',
            trim(regexp_replace(regexp_replace(value ->> 'summary', '<[^>]*>', ' ', 'g'), @space_run, ' ', 'g')))) AS text
    FROM @resume_nodes
    WHERE regexp_full_match(path, 'sections\.projects\.items\[\d+\]') AND json_type(value, '$.id') = 'VARCHAR' AND project_id != ''
), scored AS (
    SELECT projects.*, if(locked, NULL,
        5 * len([word FOR word IN string_split(
            'react typescript javascript node next nextjs python c++ c# java kotlin sql mongodb aws docker graphql php unity tailwind', ' ')
            IF contains(text, word) AND contains(lower(job_description), word)])
        + 2 * regexp_matches(text, '\b(open source|oss)\b')::INT
        + regexp_matches(text, '\b(api|backend|frontend|full[- ]?stack)\b')::INT)::INT AS score
    FROM projects JOIN jobs ON id = job_id
)
SELECT resume_id, row_number() OVER (PARTITION BY resume_id ORDER BY locked DESC, score DESC, place)::INT AS pick,
    job_id, project_id, locked, score
FROM scored QUALIFY locked OR pick <= 3
