CASE WHEN source IN ('saramin', 'wanted', 'jumpit', 'jobkorea', 'albamon', 'peoplenjob', 'albacheon', 'kowork', 'klik')
        THEN 'source_not_allowed'
     WHEN NOT regexp_matches(lower(coalesce(location, '')),
        '(^|[^a-z0-9])(norvenwick|port[^a-z0-9]+averlin|chesmere)($|[^a-z0-9])') THEN 'wrong_city'
     WHEN regexp_matches(lower(employer), 'recruit|staffing') THEN 'blocked_employer'
     ELSE 'kept' END
