WITH waiting AS (
    SELECT * FROM staging_events e
    WHERE NOT EXISTS (
        SELECT 1 FROM staging_songs s
        WHERE s.title = e.song AND s.artist_name = e.artist
          AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
    )
),
delivered AS (SELECT DISTINCT song_id, artist_id, title, artist_name FROM {{load_staging_songs}})
SELECT * FROM (
    WITH staging_events AS (SELECT * FROM waiting), staging_songs AS (SELECT * FROM delivered)
    SELECT * FROM {{facts}}
)
