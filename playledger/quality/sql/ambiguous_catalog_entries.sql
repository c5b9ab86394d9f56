WITH rivals AS (
    SELECT artist_name, title, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_id_count,
           count(DISTINCT artist_id) AS artist_id_count,
           (SELECT count(*) FROM staging_events
            WHERE page = 'NextSong' AND artist = s.artist_name AND song = s.title) AS play_count
    FROM staging_songs s
    WHERE artist_name IS NOT NULL AND title IS NOT NULL
    GROUP BY artist_name, title
    HAVING count(*) > 1
)
SELECT *, play_count * (catalog_rows - 1) AS surplus_pairs FROM rivals
