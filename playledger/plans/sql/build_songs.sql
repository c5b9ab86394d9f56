SELECT song_id, title, artist_id, CAST(year AS VARCHAR) AS year, duration
FROM staging_songs
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
