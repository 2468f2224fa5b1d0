SELECT seq, unnest(['csv', 'json']) AS file_format, loose['site'] AS site, loose['job_url'] AS job_url,
    loose['title'] AS title, loose['company'] AS company, loose['description'] AS description,
    number['min_amount'] AS min_amount, number['max_amount'] AS max_amount
FROM @feed_items WHERE feed = 'general'
