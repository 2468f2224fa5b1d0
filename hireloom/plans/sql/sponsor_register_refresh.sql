SELECT provider_id, organisation_name, town_city, county, type_rating, route FROM @register_lines WHERE is_entry
