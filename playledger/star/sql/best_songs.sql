SELECT song_id, title, artist_id, CAST(s.year AS VARCHAR) AS year, duration
FROM staging_songs s
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY s.year DESC, duration DESC, title DESC, artist_id DESC
) = 1
