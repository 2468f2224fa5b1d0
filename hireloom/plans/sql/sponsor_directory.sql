SELECT provider_id, organisation_name, count(*) AS entries, arg_min(town_city, line_id) AS town_city,
    arg_min(county, line_id) AS county, list_sort(list(DISTINCT route)) AS routes,
    list_sort(list(DISTINCT type_rating)) AS ratings
FROM @register_lines WHERE is_entry AND country_key = 'united kingdom' GROUP BY ALL
