WITH reports AS (
    SELECT seq, target_id AS run_id, name, payload FROM app_log
    WHERE kind = 'progress' AND name IS NOT NULL AND target_id IS NOT NULL AND json_valid(payload) AND payload LIKE '{%'
), latest AS (
    SELECT run_id, name, counter, arg_max(try_cast(payload ->> counter AS BIGINT), seq)
        FILTER (json_type(payload, '$.' || counter) IN ('BIGINT', 'UBIGINT')) AS reported
    FROM reports, unnest(['termsProcessed', 'termsTotal', 'listPagesProcessed', 'listPagesTotal', 'jobCardsFound',
        'jobPagesEnqueued', 'jobPagesSkipped', 'jobPagesProcessed']) AS counters(counter)
    GROUP BY ALL
), runs AS (
    SELECT run_id, sources, map(list(counter), list(total)) AS totals
    FROM (SELECT run_id, counter, count(*) AS sources, coalesce(sum(reported), 0)::BIGINT AS total FROM latest GROUP BY ALL)
    GROUP BY ALL
)
SELECT run_id, sources, totals['termsProcessed'] AS terms_processed, totals['termsTotal'] AS terms_total,
    totals['listPagesProcessed'] AS list_pages_processed, totals['listPagesTotal'] AS list_pages_total,
    totals['jobCardsFound'] AS job_cards_found, totals['jobPagesEnqueued'] AS job_pages_enqueued,
    totals['jobPagesSkipped'] AS job_pages_skipped, totals['jobPagesProcessed'] AS job_pages_processed
FROM runs
