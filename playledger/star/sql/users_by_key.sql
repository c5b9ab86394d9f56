SELECT * EXCLUDE (last_seen, event_count) FROM {{latest_users}}
