-- What apply_deliveries stores, without the id.
WITH earlier AS (
    SELECT * FROM (
        WITH log_lines AS (FROM main.log_lines WHERE parse_filename(file_path) < '2025-02-03')
        SELECT * FROM {{unseen_events}}
    )
),
first_events AS (SELECT * FROM staging_events UNION ALL SELECT * FROM earlier),
later AS (
    SELECT * FROM (
        WITH staging_events AS (SELECT * FROM first_events) SELECT * FROM {{unseen_events}}
    )
),
listed AS (
    SELECT song_id, artist_id, title, artist_name FROM staging_songs
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
new_songs AS (
    SELECT song_id, artist_id, title, artist_name FROM {{load_staging_songs}} EXCEPT FROM listed
),
waiting AS (
    SELECT * FROM first_events e ANTI JOIN listed s ON s.title = e.song AND s.artist_name = e.artist
)
SELECT *, 0 AS load_no FROM {{facts}}
UNION ALL
SELECT *, 1 FROM (WITH staging_events AS (FROM earlier) SELECT * FROM {{facts}})
UNION ALL
SELECT *, 2 FROM (
    WITH staging_events AS (FROM waiting), staging_songs AS (FROM new_songs) SELECT * FROM {{facts}}
)
UNION ALL
SELECT *, 3 FROM (
    WITH staging_events AS (FROM later), staging_songs AS (FROM listed UNION ALL FROM new_songs)
    SELECT * FROM {{facts}}
)
