WITH logged AS (
    SELECT DISTINCT seq, logged_at, actor, name, if(json_valid(payload) AND payload LIKE '{%', payload, '{}') AS body
    FROM app_log WHERE kind = 'product'
), cleaned AS (
    SELECT seq, '{' || string_agg(to_json(member.key) || ':' || member.value, ',' ORDER BY member.key) || '}' AS clean_payload
    FROM logged, json_each(body) AS member
    WHERE member.type NOT IN ('OBJECT', 'ARRAY')
        AND NOT regexp_matches(lower(member.key), 'query|url|token|secret|password|authorization|cookie|code')
    GROUP BY seq
)
SELECT seq, logged_at, actor, name, clean_payload FROM logged LEFT JOIN cleaned USING (seq)
