SELECT status_filter, count(id) AS total, max(updated_at) AS latest_updated_at,
    coalesce(latest_updated_at, 'none') || ':' || total || ':' || status_filter AS revision
FROM unnest(['all', 'applied,in_progress', 'processing,ready']) AS lists(status_filter)
LEFT JOIN jobs ON status_filter = 'all' OR list_contains(string_split(status_filter, ','), status)
GROUP BY status_filter
