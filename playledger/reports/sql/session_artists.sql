SELECT DISTINCT user_id, session_id, artist_id FROM {{facts}} WHERE user_id <> ''
