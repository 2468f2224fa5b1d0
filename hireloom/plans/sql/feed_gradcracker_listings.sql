SELECT seq, run_id, 'gradcracker' AS source, coalesce(plain['url'], plain['jobUrl']) AS job_url,
    coalesce(plain['title'], 'Unknown Title') AS title, coalesce(plain['employer'], 'Unknown Employer') AS employer,
    plain['location'] AS location, plain['salary'] AS salary, plain['jobDescription'] AS job_description,
    plain['deadline'] AS deadline, plain['applicationLink'] AS application_link,
    CASE json_type(item, '$.disciplines')
        WHEN 'VARCHAR' THEN item ->> 'disciplines'
        WHEN 'ARRAY' THEN coalesce(array_to_string(
            [part ->> '$' FOR part IN json_extract(item, '$.disciplines[*]') IF json_type(part) = 'VARCHAR'], ', '), '')
    END AS disciplines
FROM @feed_items WHERE feed = 'gradcracker' AND job_url IS NOT NULL
