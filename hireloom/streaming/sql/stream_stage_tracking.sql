SELECT * FROM @tracked_applications
