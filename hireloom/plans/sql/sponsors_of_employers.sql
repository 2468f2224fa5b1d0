-- Compares each name in the enclosing statement's table "employers" with every sponsor.
WITH sponsors AS (
    SELECT provider_id, name AS organisation_name, line_id, @company_key AS matched_name
    FROM (SELECT provider_id, organisation_name AS name, min(line_id) AS line_id FROM @register_lines WHERE is_entry GROUP BY ALL)
), names AS (
    SELECT DISTINCT name AS employer, @company_key AS key FROM employers WHERE trim(name, @white_space) != ''
), pairs AS (
    -- DuckDB's distance counts bytes, so a pair's non-ASCII letters first become ASCII ones that no key holds.
    SELECT *, greatest(length(key), length(matched_name)) AS longer,
        regexp_replace(key || matched_name, '[[:ascii:]]+', '', 'g') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,./:;<=>?[]^{|}~' AS narrow
    FROM names, sponsors
), scored AS (
    SELECT *, if(key = matched_name, 100, floor(0.5 + 100 * (longer - if(wide = '', levenshtein(key, matched_name),
        levenshtein(translate(key, wide, narrow), translate(matched_name, wide, narrow)))) / longer))::INT AS score
    FROM pairs
)
SELECT employer, provider_id, organisation_name, matched_name, score,
    row_number() OVER (PARTITION BY employer ORDER BY score DESC, line_id)::INT AS rank
FROM scored WHERE score >= 50
