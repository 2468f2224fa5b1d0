-- Each logged request once; body is its payload if that is a JSON object.
SELECT DISTINCT seq, logged_at, name, target_id,
    if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS body,
    strftime(timezone('UTC', logged_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS logged_text
FROM app_log WHERE kind = 'request'
