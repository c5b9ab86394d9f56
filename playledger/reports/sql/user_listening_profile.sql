WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays
    FROM {{facts}}
    WHERE user_id <> ''
)
SELECT user_id, count(*) AS songplay_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT song_id) AS song_count, count(DISTINCT artist_id) AS artist_count,
       min(start_time) AS first_play, max(start_time) AS last_play,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share,
       first(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id
FROM plays
GROUP BY user_id
