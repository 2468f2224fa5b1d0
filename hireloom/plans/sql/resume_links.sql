WITH links AS (
    SELECT *, if(key = 'url', 'href', 'url') AS member, trim(value ->> member, @white_space) AS destination_url,
        regexp_extract(path, '^sections\.([a-z]+)\.items\[(\d+)\]\.(url|website)$', ['section', 'place']) AS item
    FROM @resume_nodes WHERE key IN ('url', 'website') AND type = 'OBJECT'
)
SELECT resume_id, path || '.' || member AS source_path, job_id, destination_url, CASE
    WHEN json_type(value, '$.label') = 'VARCHAR' AND trim(value ->> 'label', @white_space) != ''
        THEN trim(value ->> 'label', @white_space)[:200]
    WHEN path = 'basics.' || key THEN 'Portfolio'
    WHEN item.section = '' THEN 'Resume Link'
    WHEN item.section IN ('projects', 'experience', 'education')
        OR key = 'url' AND item.section IN ('profiles', 'awards', 'certificates', 'publications', 'volunteer')
        THEN upper(item.section[1]) || rtrim(item.section[2:], 's') || ' Link ' || (item.place::INT + 1)
    ELSE 'Resume Link ' || (item.place::INT + 1) END AS source_label
FROM links WHERE regexp_matches(destination_url, '(?i)^https?://[^/?#:\s]')
