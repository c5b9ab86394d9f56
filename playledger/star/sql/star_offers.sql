-- How many rows a load offers to each star table, and how many have a required null.
SELECT 'songplays' AS table_name, count(*) AS offered_rows,
       count(*) - (SELECT count(*) FROM {{facts}}) AS violating_rows
FROM {{songplay_pairs}}
UNION ALL
SELECT 'users', count(*), count(*) - count(user_id) FROM {{user_rows}}
UNION ALL
SELECT 'songs', count(*), count(*) FILTER (song_id IS NULL OR artist_id IS NULL) FROM staging_songs
UNION ALL
SELECT 'artists', count(*), count(*) - count(artist_id) FROM {{artist_rows}}
UNION ALL
SELECT 'time', count(*), count(*) - count(ts) FROM staging_events
