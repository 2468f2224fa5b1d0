WITH kept AS (
    SELECT id AS link_id, job_id, clicked_at, request_id, coalesce(lower(trim(user_agent, @white_space)), '') AS agent,
        regexp_replace(trim(ip, @white_space), '^::ffff:', '') AS address,
        regexp_extract(lower(referrer), '^([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)(:\d+)?',
            ['scheme', 'host', 'port']) AS origin
    FROM link_hits JOIN tracer_links USING (token)
    WHERE is_active AND (destination_url ILIKE 'http://%' OR destination_url ILIKE 'https://%')
), located AS (
    SELECT *, CASE WHEN regexp_full_match(address, '\d+(\.\d+){3}') THEN regexp_replace(address, '\d+$', '0/24')
        WHEN contains(address, ':') AND replace(address, ':', '') != ''
            THEN array_to_string(regexp_extract_all(address, '[^:]+')[:4], ':') || '::/64' END AS network
    FROM kept
)
SELECT link_id, job_id, clicked_at, request_id, epoch_ms(1000 * clicked_at)::DATE AS day,
    regexp_matches(agent, '\b(bot|crawler|spider|preview|scanner|security|headless|curl|wget|slackbot|discordbot'
        || '|facebookexternalhit|whatsapp|skypeuripreview|linkedinbot|googleimageproxy)\b') AS is_likely_bot,
    CASE WHEN regexp_matches(agent, 'tablet|ipad') THEN 'tablet' WHEN regexp_matches(agent, 'mobile|iphone|android') THEN 'mobile'
         WHEN regexp_matches(agent, 'windows|macintosh|linux|x11|cros') THEN 'desktop' ELSE 'unknown' END AS device_type,
    CASE WHEN is_likely_bot THEN 'bot' WHEN agent LIKE '%edg/%' THEN 'edge' WHEN regexp_matches(agent, 'opr/|opera') THEN 'opera'
         WHEN agent LIKE '%chrome/%' THEN 'chrome' WHEN agent LIKE '%firefox/%' THEN 'firefox'
         WHEN agent LIKE '%safari/%' THEN 'safari' ELSE 'unknown' END AS ua_family,
    CASE WHEN agent LIKE '%windows%' THEN 'windows' WHEN agent LIKE '%android%' THEN 'android'
         WHEN regexp_matches(agent, 'iphone|ipad|ios') THEN 'ios' WHEN regexp_matches(agent, 'mac os|macintosh') THEN 'macos'
         WHEN agent LIKE '%linux%' THEN 'linux' ELSE 'unknown' END AS os_family,
    nullif(origin.host || if(origin.scheme || origin.port IN ('http:80', 'https:443'), '', origin.port), '') AS referrer_host,
    sha256(network) AS ip_hash,
    if(network IS NULL AND agent = '', NULL,
       sha256(coalesce(network, 'na') || '|' || if(agent = '', 'na', agent) || '|' || day)) AS fingerprint
FROM located
