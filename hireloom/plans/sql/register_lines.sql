-- Each line below a header, split into fields one character at a time.
WITH RECURSIVE reading(line_id, rest, is_quoted, field, fields) AS (
    SELECT line_id, line, false, '', []::VARCHAR[] FROM sponsor_lines WHERE line_no != 1
    UNION ALL
    SELECT line_id, rest[if(is_quoted AND rest[:2] = '""', 3, 2):],
        CASE WHEN is_quoted AND rest[:2] = '""' THEN true WHEN rest[1] = '"' THEN NOT is_quoted ELSE is_quoted END,
        CASE WHEN is_quoted AND rest[:2] = '""' THEN field || '"' WHEN rest[1] = '"' THEN field
             WHEN rest[1] = ',' AND NOT is_quoted THEN '' ELSE field || rest[1] END,
        if(rest[1] = ',' AND NOT is_quoted, fields || [field], fields)
    FROM reading WHERE rest != ''
), lines AS (
    SELECT line_id, [trim(text, @white_space) FOR text IN fields || [field]] AS cells FROM reading WHERE rest = ''
)
SELECT line_id, provider_id, country_key, downloaded_at, len(cells) >= 5 AS is_entry, cells[1] AS organisation_name,
    cells[2] AS town_city, cells[3] AS county, cells[4] AS type_rating, cells[5] AS route
FROM lines JOIN sponsor_lines USING (line_id)
