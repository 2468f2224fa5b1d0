SELECT *, coalesce(
    [target FOR target IN [if(json_valid(stage_event_payload), stage_event_payload, NULL) ->> 'suggestedStageTarget', classification_label]
     IF target IN ('no_change', 'applied', 'recruiter_screen', 'assessment', 'hiring_manager_screen', 'technical_interview',
        'onsite', 'offer', 'rejected', 'withdrawn', 'closed')][1],
    MAP {'interview': 'technical_interview', 'offer': 'offer', 'rejection': 'rejected', 'update': 'recruiter_screen'}[message_type],
    'no_change') AS target
FROM inbox_messages
