WITH raw AS (
    SELECT seq, fetched_at,
        [coalesce([entry.value FOR entry IN headers IF lower(entry.name) = wanted][1], '')
         FOR wanted IN ['from', 'subject', 'date']] AS header,
        regexp_extract(header[1], '(?s)^(.*?)<([^>]+)>$', ['name', 'address']) AS sender
    FROM mail_fetches
)
SELECT seq, nullif(trim(sender.name, @white_space), '') AS sender_name,
    lower(trim(if(sender.address = '', header[1], sender.address), @white_space)) AS from_address,
    regexp_extract_all(from_address, '(?s)^[^@]+@(.*)', 1)[1] AS from_domain, header[2] AS subject,
    epoch_ms(coalesce(try_strptime(header[3].regexp_replace('^\w{3}, | \(.*\)$', '', 'g').replace('GMT', '+0000'),
        '%d %b %Y %H:%M:%S %z'), fetched_at)) AS received_at
FROM raw
