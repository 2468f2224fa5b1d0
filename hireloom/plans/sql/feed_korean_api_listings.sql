WITH items AS (
    SELECT * FROM @feed_items WHERE feed IN ('wanted', 'jumpit') AND loose['id'] IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY run_id, feed, loose['id'])
)
SELECT seq, run_id, feed AS source, loose['id'] AS source_job_id, 'https://wanted.example/wd/' || loose['id'] AS job_url,
    coalesce(nullif(one_line['position'], ''), 'Unknown Title') AS title,
    coalesce(nullif(one_line['company.name'], ''), 'Unknown Company') AS employer,
    nullif(coalesce(one_line['address.location'], one_line['address.country']), '') AS location,
    NULL AS job_type, nullif(one_line['due_time'], '') AS deadline, NULL AS skills
FROM items WHERE feed = 'wanted'
UNION ALL
SELECT seq, run_id, feed, loose['id'], 'https://jumpit.example/position/' || loose['id'],
    coalesce(nullif(one_line['title'], ''), 'Unknown Title'),
    coalesce(nullif(one_line['companyName'], ''), 'Unknown Company'),
    list_aggregate([plain['locations[' || place || ']']
        FOR place IN range(json_array_length(item, '$.locations')::BIGINT)], 'string_agg', ', '),
    nullif(coalesce(one_line['employType'], one_line['career']), ''),
    if((item -> 'alwaysOpen')::VARCHAR = 'true', '상시채용', nullif(one_line['dueDate'], '')),
    list_aggregate([plain['techStacks[' || place || '].title']
        FOR place IN range(json_array_length(item, '$.techStacks')::BIGINT)], 'string_agg', ', ')
FROM items WHERE feed = 'jumpit'
