"""DuckDB reference implementations of the named corpus queries, used by the tests to cross-check results."""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM phrases
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), windows AS (
    SELECT lang, unnest([words[place:place + 4] FOR place IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS (
    SELECT lang, words[:size] AS words, count(*) AS f FROM windows JOIN range(1, 6) sizes(size) ON size <= len(words)
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts
), weakest AS (
    SELECT cuts.lang, cuts.words, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN (SELECT lang, count(*) AS n FROM windows GROUP BY lang) USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
WHERE NOT EXISTS (
    FROM counts longer WHERE longer.lang = weakest.lang AND len(longer.words) > len(weakest.words) AND longer.f >= a
        AND contains(' ' || array_to_string(longer.words, ' ') || ' ', ' ' || phrase || ' ')
)
QUALIFY rank <= 2000
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""
