SELECT if(grouping(provider_id) = 1, 'total', 'provider') AS scope, coalesce(provider_id, 'all') AS provider_id,
    count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS dropped_lines,
    count(DISTINCT (provider_id, organisation_name)) FILTER (is_entry) AS organisations,
    max(downloaded_at) FILTER (is_entry) AS last_updated
FROM sponsor_lines LEFT JOIN (SELECT line_id, is_entry, organisation_name FROM @register_lines) USING (line_id)
GROUP BY ROLLUP (sponsor_lines.provider_id)
