WITH plays AS (
    SELECT *, row_number() OVER () AS play_no FROM staging_events WHERE page = 'NextSong'
)
SELECT ts, userid, sessionid, artist, song, song_id, artist_id,
       CASE WHEN song_id IS NULL THEN 'none'
            WHEN title = song AND artist_name = artist THEN 'exact' ELSE 'loose' END AS match_kind
FROM plays
LEFT JOIN (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
    ON lower(trim(title, ' ')) = lower(trim(song, ' '))
    AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY match_kind, abs(duration - length), song_id, artist_id
) = 1
