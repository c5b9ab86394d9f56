WITH faults AS (
    SELECT 'songplays' AS table_name,
           CASE WHEN start_time IS NULL THEN 'start_time' WHEN user_id IS NULL THEN 'user_id'
                WHEN song_id IS NULL THEN 'song_id' WHEN artist_id IS NULL THEN 'artist_id'
                WHEN session_id IS NULL THEN 'session_id' END AS column_name
    FROM {{songplay_pairs}}
    UNION ALL
    SELECT 'users', 'user_id' FROM {{user_rows}} WHERE user_id IS NULL
    UNION ALL
    SELECT 'songs', CASE WHEN song_id IS NULL THEN 'song_id'
                         WHEN artist_id IS NULL THEN 'artist_id' END
    FROM staging_songs
    UNION ALL
    SELECT 'artists', 'artist_id' FROM {{artist_rows}} WHERE artist_id IS NULL
    UNION ALL
    SELECT 'time', 'start_time' FROM staging_events WHERE ts IS NULL
)
SELECT table_name, 'required_null' AS reason, column_name, count(*) AS rejected_count
FROM faults
WHERE column_name IS NOT NULL
GROUP BY table_name, column_name
