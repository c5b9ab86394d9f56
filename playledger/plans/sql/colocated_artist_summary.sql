WITH facts AS {{facts}}
SELECT artist_id, count(*) AS artist_rows,
       (SELECT count(song_id) FROM staging_songs s WHERE s.artist_id = a.artist_id) AS song_rows,
       (SELECT count(*) FROM facts f WHERE f.artist_id = a.artist_id) AS songplay_count,
       (SELECT count(DISTINCT song_id) FROM facts f WHERE f.artist_id = a.artist_id) AS songs_played
FROM {{build_artists}} a
GROUP BY artist_id
