SELECT DISTINCT event_type FROM typed
