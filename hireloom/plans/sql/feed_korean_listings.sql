SELECT seq, run_id, loose['site'] AS source, loose['id'] AS source_job_id, loose['job_url'] AS job_url,
    coalesce(loose['title'], 'Unknown Title') AS title, coalesce(loose['company'], 'Unknown Company') AS employer,
    loose['location'] AS location, loose['salary'] AS salary, loose['description'] AS job_description,
    loose['job_type'] AS job_type, loose['deadline'] AS deadline, loose['skills'] AS skills,
    if(json_type(item, '$.is_remote') = 'BOOLEAN', loose['is_remote'] = 'true', NULL) AS is_remote
FROM @feed_items
WHERE feed = 'korean' AND job_url IS NOT NULL
    AND source IN ('saramin', 'wanted', 'jumpit', 'jobkorea', 'albamon', 'peoplenjob', 'albacheon', 'kowork', 'klik')
QUALIFY seq = min(seq) OVER (PARTITION BY run_id, job_url)
