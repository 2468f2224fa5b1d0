SELECT messages.id AS message_id, provider, account_key, sync_run_id, processing_status, received_at, subject,
    coalesce(nullif(trim(sender_name, @white_space), ''),
        nullif(trim(regexp_replace(trim(from_address, @white_space), '(?s)^([^<]+)<.*', '\1'), @white_space), ''),
        'Unknown sender') AS sender_label,
    jobs.id AS job_id,
    coalesce(nullif(concat_ws(' - ', nullif(trim(employer, @white_space), ''), nullif(trim(title, @white_space), '')), ''),
        jobs.id) AS job_label
FROM inbox_messages AS messages LEFT JOIN jobs ON jobs.id = matched_job_id
