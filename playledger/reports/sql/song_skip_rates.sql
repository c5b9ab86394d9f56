WITH plays AS (
    SELECT DISTINCT userid, sessionid, ts, artist, song, length
    FROM staging_events
    WHERE page = 'NextSong' AND userid <> '' AND sessionid IS NOT NULL AND ts IS NOT NULL
),
heard AS (
    SELECT *, (SELECT min(epoch_us(n.ts) - epoch_us(p.ts)) / 1e6 FROM plays n
               WHERE n.userid = p.userid AND n.sessionid = p.sessionid AND n.ts > p.ts) AS seconds
    FROM plays p
)
SELECT artist, song, count(*) AS judged_count,
       count(*) FILTER (seconds < length / 2) AS skipped_count,
       skipped_count / judged_count AS skip_rate
FROM heard
WHERE seconds IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0
GROUP BY artist, song
