SELECT f.start_time, f.user_id, f.level, u.gender, u.level AS current_level, f.song_id,
       (SELECT max(title) FROM {{build_songs}} s WHERE s.song_id = f.song_id) AS title,
       f.artist_id, a.name AS artist_name, a.location AS artist_location,
       t.year, t.month, t.hour, t.weekday
FROM {{facts}} f
JOIN {{time_by_key}} t ON t.start_time = f.start_time
JOIN {{artists_by_key}} a ON a.artist_id = f.artist_id
LEFT JOIN {{users_by_key}} u ON u.user_id = f.user_id
