WITH per_fact AS (
    SELECT (SELECT count(*) FROM {{build_users}} d WHERE d.user_id = f.user_id) AS users,
           (SELECT count(*) FROM {{build_songs}} d WHERE d.song_id = f.song_id) AS songs,
           (SELECT count(*) FROM {{build_artists}} d WHERE d.artist_id = f.artist_id) AS artists,
           (SELECT count(*) FROM {{build_time}} d WHERE d.start_time = f.start_time) AS time
    FROM {{facts}} f
)
SELECT dimension, count(*) FILTER (matches = 0) AS orphan_count,
       count(*) FILTER (matches = 1) AS single_count,
       count(*) FILTER (matches > 1) AS multiplied_count,
       CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows
FROM unnest(['users', 'songs', 'artists', 'time']) dimensions(dimension)
LEFT JOIN (UNPIVOT per_fact ON COLUMNS(*) INTO NAME dimension VALUE matches) USING (dimension)
GROUP BY dimension
