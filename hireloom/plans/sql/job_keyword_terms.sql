WITH raw AS (
    SELECT id, trim(employer, @white_space) AS company,
        if(skills != '', regexp_split_to_array(skills, '[,\n|]'),
           [part ->> '$' FOR part IN json_extract(if(json_valid(tailored_skills), tailored_skills, NULL), '$[*]')
            IF json_type(part) = 'VARCHAR']) AS pieces
    FROM jobs
), pieces AS (
    SELECT id, company, trim(unnest(pieces), @white_space) AS term, generate_subscripts(pieces, 1) AS place FROM raw
), firsts AS (
    SELECT id, arg_min(term, place) AS term, min(place) AS place
    FROM pieces WHERE lower(term) NOT IN ('', lower(company)) GROUP BY id, lower(term)
)
SELECT id AS job_id, coalesce(found, []) AS terms, terms[:2] AS keywords,
    nullif(array_to_string(['"' || word || '"' FOR word IN [company] || keywords IF word != ''], ' '), '') AS search_phrase
FROM raw LEFT JOIN (SELECT id, list(term ORDER BY place) AS found FROM firsts GROUP BY id) USING (id)
