WITH plays AS (
    SELECT ts, ts + to_seconds(ceil(length)) AS ended
    FROM (SELECT DISTINCT userid, sessionid, ts, length FROM staging_events WHERE page = 'NextSong')
    WHERE ts IS NOT NULL AND length > 0 AND length <= 86400
),
starts AS (
    SELECT ts, (SELECT count(*) FROM plays o WHERE o.ts <= p.ts AND p.ts < o.ended) AS running
    FROM plays p
)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS start_count, max(running) AS peak_count,
       first(ts ORDER BY running DESC, ts) AS peak_at
FROM starts
GROUP BY hour_start
