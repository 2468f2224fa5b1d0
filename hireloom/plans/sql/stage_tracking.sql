SELECT * EXCLUDE (last_seq) FROM @tracked_applications
