SELECT seq, from_address, subject, received_at FROM @mail_headers JOIN mail_fetches USING (seq)
WHERE epoch_ms(received_at) > timezone('UTC', fetched_at) - INTERVAL 90 DAY
    AND (regexp_matches(from_address, '(careers|jobs|recruiting|talent)@') OR regexp_matches(lower(subject),
        'application|thank(s| you) for applying|interview|assessment|coding challenge|take-home|availability|offer|referral'
        || '|recruiter|hiring (team|freeze)|regret to inform|not (moving forward|selected)|unable to proceed'
        || '|moving forward with other candidates|position (has been filled|on hold)|withdrawn'))
    AND NOT regexp_matches(lower(subject),
        'newsletter|webinar|course|discount|event invitation|job search council|matched new opportunities')
