WITH nodes AS MATERIALIZED (
    FROM @resume_nodes
), hidden AS (
    SELECT resume_id, regexp_replace(path, '\.visible$', '') AS item FROM nodes
    WHERE path LIKE '%].visible' AND value::VARCHAR = 'false'
), samples AS (
    SELECT nodes.resume_id, lower(string_agg(value ->> '$', chr(10))) AS prose
    FROM nodes ANTI JOIN hidden ON hidden.resume_id = nodes.resume_id AND item = regexp_replace(path, '\.\w+$', '')
    WHERE type = 'VARCHAR' AND regexp_full_match(path, 'basics\.(headline|label|summary)|sections\.(summary\.content'
        || '|projects\.items\[\d+\]\.(description|summary)|experience\.items\[\d+\]\.(position|summary))')
    GROUP BY ALL
), marks(name, words, letters) AS (
    VALUES ('english', 'the and with for from using building developed delivered experience led', ''),
        ('german', 'und mit für der die das ich nicht entwicklung erfahrung verantwortlich', 'äöüß'),
        ('french', 'et avec pour les des une dans sur expérience développement responsable', 'àâæçéèêëîïôœùûüÿ'),
        ('spanish', 'y con para los las una que experiencia desarrollo responsable lideré', 'áéíóúñ¿¡')
), scores AS (
    SELECT resume_id, name, coalesce(
        len([word FOR word IN regexp_extract_all(prose, '\pL+') IF list_contains(string_split(words, ' '), word)])
        + 3 * len([letter FOR letter IN regexp_extract_all(prose, '[^[:ascii:]]') IF contains(letters, letter)]), 0) AS score
    FROM resumes LEFT JOIN samples USING (resume_id), marks
), ranked AS (
    SELECT resume_id, arg_max(name, score) AS winner, list(score ORDER BY score DESC) AS ranking FROM scores GROUP BY ALL
)
SELECT resume_id, ranking[1]::INT AS best_score,
    best_score >= if(winner = 'english', 4, 3) AND best_score >= ranking[2] + 2 AS detected,
    if(detected, winner, 'english') AS language
FROM ranked
