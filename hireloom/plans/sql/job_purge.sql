WITH gone AS (
    SELECT id FROM jobs WHERE status = 'expired' OR suitability_score < 30 AND status NOT IN ('applied', 'in_progress')
), counts(table_name, rows_before, rows_deleted, rows_unlinked) AS (
    SELECT 'jobs', count(*), count(*) FILTER (id IN (FROM gone)), 0 FROM jobs
    UNION ALL SELECT 'stage_events', count(*), count(*) FILTER (application_id IN (FROM gone)), 0 FROM stage_events
    UNION ALL SELECT 'tracer_links', count(*), count(*) FILTER (job_id IN (FROM gone)), 0 FROM tracer_links
    UNION ALL SELECT 'chat_messages', count(*), count(*) FILTER (job_id IN (FROM gone)), 0 FROM chat_messages
    UNION ALL SELECT 'inbox_messages', count(*), 0, count(*) FILTER (matched_job_id IN (FROM gone)) FROM inbox_messages
    UNION ALL SELECT 'link_hits', count(*),
        count(*) FILTER (token IN (SELECT token FROM tracer_links WHERE job_id IN (FROM gone))), 0 FROM link_hits
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
