WITH plays AS (
    SELECT DISTINCT userid, sessionid, iteminsession, ts, level
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT date_trunc('hour', ts) AS hour_start, level, count(*) AS play_count,
       count(DISTINCT nullif(userid, '')) AS listener_count
FROM plays
GROUP BY ALL
