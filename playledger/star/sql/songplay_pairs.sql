-- Every play with every catalogue row of exactly its title and artist name.
SELECT e.ts AS start_time, e.userid AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionid AS VARCHAR) AS session_id, e.location, e.useragent AS user_agent
FROM staging_events e, staging_songs s
WHERE e.page = 'NextSong' AND e.song = s.title AND e.artist = s.artist_name
