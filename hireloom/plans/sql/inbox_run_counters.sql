SELECT provider, account_key, sync_run_id, min(fetched_at) AS started_at, count(is_kept) AS discovered,
    count(state) AS classified, count(*) FILTER (state.status != 'ignored') AS relevant, count(state.job) AS matched,
    discovered - classified AS errored,
    row_number() OVER (PARTITION BY provider, account_key ORDER BY min(fetched_at) DESC, sync_run_id)::INT AS recency
FROM mail_fetches LEFT JOIN (SELECT seq, state, true AS is_kept FROM @synced_fetches) USING (seq)
GROUP BY provider, account_key, sync_run_id
