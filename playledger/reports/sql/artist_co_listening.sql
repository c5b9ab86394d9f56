WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions FROM {{session_artists}}
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id, session_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT artist_id,
       CAST(row_number() OVER (
           PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id
       ) AS INTEGER) AS neighbour_no,
       other_artist_id, shared_sessions, similarity
FROM pairs
QUALIFY neighbour_no <= 10
