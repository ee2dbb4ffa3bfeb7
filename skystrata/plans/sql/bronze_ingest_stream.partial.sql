SELECT * EXCLUDE (document) FROM hub_events
