WITH RECURSIVE heard AS {{session_artists}},
found(user_id, session_id, ids) AS (
    SELECT user_id, session_id, [artist_id] FROM heard
    UNION ALL
    SELECT user_id, session_id, list_append(ids, artist_id)
    FROM found JOIN heard USING (user_id, session_id)
    WHERE artist_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, artist_id) >= 20
)
SELECT ids[1] AS artist_1, ids[2] AS artist_2, ids[3] AS artist_3, ids[4] AS artist_4,
       CAST(len(ids) AS INTEGER) AS set_size, count(*) AS session_count
FROM found
WHERE len(ids) > 1
GROUP BY ids
