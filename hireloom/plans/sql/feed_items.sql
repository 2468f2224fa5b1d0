-- Every JSON object in the feeds (the items, for result pages), with its leaves by path in three readings.
WITH readable AS (
    SELECT *, payload::JSON AS document FROM feed_records WHERE json_valid(payload)
), pages AS (
    SELECT *, CASE WHEN feed != 'hiringcafe' THEN [document]
                   WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                   ELSE json_extract(document, '$.results[*]') END AS items
    FROM readable
), items AS (
    SELECT seq, run_id, feed, search_term, fetched_at, generate_subscripts(items, 1)::INT AS pos, unnest(items) AS item
    FROM pages
), leaves AS (
    SELECT seq, pos, replace(node.fullkey[3:], '"', '') AS path, node.type, node.value ->> '$' AS text
    FROM items, json_tree(item) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
), readings AS (
    SELECT seq, pos,
        map(list(path), list(nullif(trim(text, @white_space), ''))) AS loose,
        map(list(path), list(if(type = 'VARCHAR', nullif(text, ''), NULL))) AS plain,
        map(list(path), list(if(type = 'VARCHAR' AND text != '', trim(regexp_replace(text, @space_run, ' ', 'g')), NULL))) AS one_line,
        map(list(path), list(list_filter([try_cast(trim(text, @white_space) AS DOUBLE)], lambda n: isfinite(n))[1])) AS number
    FROM leaves GROUP BY ALL
)
SELECT * FROM items LEFT JOIN readings USING (seq, pos) WHERE json_type(item) = 'OBJECT'
