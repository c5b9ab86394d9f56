SELECT cells['artist_id'] AS artist_id,
       TRY_CAST(cells['artist_latitude'] AS DOUBLE) AS artist_latitude,
       cells['artist_location'] AS artist_location,
       TRY_CAST(cells['artist_longitude'] AS DOUBLE) AS artist_longitude,
       cells['artist_name'] AS artist_name, TRY_CAST(cells['duration'] AS DOUBLE) AS duration,
       TRY_CAST(cells['num_songs'] AS BIGINT) AS num_songs, cells['song_id'] AS song_id,
       cells['title'] AS title, TRY_CAST(cells['year'] AS BIGINT) AS year
FROM {{checked_records}}
WHERE source = 'song' AND reason IS NULL
