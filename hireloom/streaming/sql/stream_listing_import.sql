SELECT job_url, seq, pos, source, title, employer, location, salary FROM @new_listings
