WITH reactions AS (
    SELECT DISTINCT userid AS user_id, sessionid AS session_id, ts AS reacted_at, page AS reaction
    FROM staging_events
    WHERE page IN ('Like', 'Dislike', 'SaveSong')
      AND userid <> '' AND sessionid IS NOT NULL AND ts IS NOT NULL
)
SELECT r.*, ts AS played_at, artist, song
FROM reactions r
LEFT JOIN {{dated_listens}}
    ON userid = user_id AND sessionid = session_id
    AND ts BETWEEN reacted_at - INTERVAL 10 MINUTE AND reacted_at
QUALIFY row_number() OVER (
    PARTITION BY user_id, session_id, reacted_at, reaction ORDER BY ts DESC, artist DESC, song DESC
) = 1
