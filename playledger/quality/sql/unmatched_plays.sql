SELECT artist, song,
       CASE WHEN artist IS NULL OR song IS NULL THEN 'missing_field'
            WHEN artist IN (SELECT artist_name FROM staging_songs) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       count(*) AS play_count, count(DISTINCT nullif(userid, '')) AS listener_count,
       max(ts) AS last_played
FROM staging_events e ANTI JOIN staging_songs s ON s.title = e.song AND s.artist_name = e.artist
WHERE page = 'NextSong'
GROUP BY artist, song
