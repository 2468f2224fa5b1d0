WITH searched AS (
    SELECT id, discovered, phrase, unnest([8, 12, 0]) AS bonus,
        lower(trim(unnest([title, employer, location]), @white_space)) AS field,
        CASE WHEN status IN ('ready', 'discovered', 'applied') THEN status
             WHEN status = 'processing' THEN 'discovered' ELSE 'other' END AS status_group
    FROM @timed_jobs, unnest(['backend', 'norvenwick', 'quilondorsystemsltd']) AS phrases(phrase)
), forms AS (
    SELECT *, regexp_split_to_array(field, @space_run) AS words, array_to_string(words, '') AS compact FROM searched
), hits AS (
    SELECT phrase, id, discovered, status_group, max(bonus + CASE
        WHEN field = phrase THEN 1000
        WHEN list_contains(words, phrase) THEN 920
        WHEN starts_with(field, phrase) THEN 880
        WHEN list_bool_or([starts_with(word, phrase) FOR word IN words]) THEN 820
        WHEN contains(field, phrase) THEN 760
        WHEN contains(compact, phrase) THEN 700
        WHEN compact LIKE '%' || regexp_replace(phrase, '(.)', '\1%', 'g')
            THEN 500 + floor(100 * length(phrase) / length(compact) + 0.5)
        ELSE 0 END)::INT AS score
    FROM forms GROUP BY ALL HAVING score >= 600
)
SELECT phrase, id AS job_id, score, status_group,
    dense_rank() OVER (PARTITION BY phrase
        ORDER BY best DESC, list_position(['ready', 'discovered', 'applied', 'other'], status_group))::INT AS group_rank,
    row_number() OVER (PARTITION BY phrase, status_group ORDER BY score DESC, discovered DESC NULLS LAST, id DESC) AS rank
FROM (SELECT *, max(score) OVER (PARTITION BY phrase, status_group) AS best FROM hits)
