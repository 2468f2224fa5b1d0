SELECT * FROM @listing_union ANTI JOIN jobs USING (job_url)
QUALIFY row_number() OVER (PARTITION BY job_url ORDER BY seq, pos) = 1
