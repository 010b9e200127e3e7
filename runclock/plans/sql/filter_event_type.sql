SELECT * EXCLUDE (added) FROM executor_events WHERE added
