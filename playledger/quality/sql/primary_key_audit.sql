WITH dimension_keys AS (
    SELECT 'users' AS table_name, user_id AS key_value FROM {{user_rows}}
    UNION ALL SELECT 'songs', song_id FROM staging_songs
    UNION ALL SELECT 'artists', artist_id FROM {{artist_rows}}
    UNION ALL SELECT 'time', strftime(ts, '%Y-%m-%d %H:%M:%S.%f') FROM staging_events
)
SELECT *, count(*) AS n_rows FROM dimension_keys
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
