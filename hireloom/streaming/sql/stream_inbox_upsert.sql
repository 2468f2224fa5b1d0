WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT decisions.*, [provider, account_key, external_message_id] AS key, row_number() OVER (PARTITION BY key ORDER BY seq) AS turn
    FROM mail_fetches JOIN @mail_route_decisions AS decisions USING (seq)
), replay(key, upserts, is_new, status, auto_link_seq) AS (
    SELECT key, 0::BIGINT, id IS NULL, coalesce(stored.processing_status, 'pending_user'), NULL::BIGINT
    FROM arrivals LEFT JOIN inbox_messages AS stored ON key = [provider, account_key, external_message_id] WHERE turn = 1
    UNION ALL
    SELECT replay.key, turn, is_new, if(status = 'pending_user', processing_status, status),
        if(status = 'pending_user' AND processing_status = 'auto_linked', seq, auto_link_seq)
    FROM replay JOIN arrivals ON arrivals.key = replay.key AND turn = upserts + 1
)
SELECT replay.key[1] AS provider, replay.key[2] AS account_key, replay.key[3] AS external_message_id,
    status AS processing_status, matched_job_id, match_confidence, message_type, upserts, is_new, auto_link_seq
FROM replay JOIN arrivals ON arrivals.key = replay.key AND turn = upserts
QUALIFY upserts = max(upserts) OVER (PARTITION BY replay.key)
