WITH songs AS (
    SELECT max(year) FILTER (year > 0) // 10 * 10 AS decade,
           (SELECT count(*) FROM {{facts}} f WHERE f.song_id = listed.song_id) AS plays
    FROM staging_songs listed
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY song_id
)
SELECT decade, count(*) AS song_count, count(*) FILTER (plays > 0) AS played_count,
       CAST(sum(plays) AS BIGINT) AS songplay_count, played_count / song_count AS played_share
FROM songs
GROUP BY decade
