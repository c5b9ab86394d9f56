WITH libraries AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS songs
    FROM {{facts}}
    WHERE user_id <> ''
    GROUP BY user_id, song_id
    QUALIFY songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_songs,
       count(*) / (a.songs + b.songs - count(*)) AS similarity
FROM libraries a JOIN libraries b USING (song_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.songs, b.songs
HAVING similarity >= 0.5
