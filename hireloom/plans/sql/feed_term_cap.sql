SELECT seq, run_id, feed, search_term, loose[if(feed = 'adzuna', 'redirect_url', 'job_url')] AS job_url,
    row_number() OVER (PARTITION BY run_id, feed, search_term ORDER BY seq)::INT AS term_rank
FROM @feed_items
WHERE feed IN ('adzuna', 'general') AND job_url IS NOT NULL
    AND (feed = 'general' AND regexp_full_match(loose['date_posted'], '\d{4}-\d\d-\d\d')
        AND try_cast(loose['date_posted'] AS DATE) < (timezone('UTC', fetched_at) - INTERVAL 72 HOUR)::DATE) IS NOT TRUE
QUALIFY term_rank <= if(feed = 'adzuna', 50, 200)
