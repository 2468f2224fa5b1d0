SELECT seq, coalesce(pos, 1) AS pos, run_id, feed, source, source_job_id, job_url, title, employer, location, salary,
    job_description, job_type
FROM (
    FROM @feed_general_listings
    UNION ALL BY NAME FROM @feed_adzuna_listings
    UNION ALL BY NAME FROM @feed_hiringcafe_listings
    UNION ALL BY NAME FROM @feed_ukvisa_listings
    UNION ALL BY NAME FROM @feed_startup_listings
    UNION ALL BY NAME FROM @feed_gradcracker_listings
    UNION ALL BY NAME FROM @feed_korean_listings
    UNION ALL BY NAME FROM @feed_korean_api_listings
    UNION ALL BY NAME FROM @feed_saramin_listings
) JOIN (SELECT seq, feed FROM feed_records) USING (seq)
