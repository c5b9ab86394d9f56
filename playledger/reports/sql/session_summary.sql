SELECT userid AS user_id, sessionid AS session_id, min(ts) AS started, max(ts) AS ended,
       count(*) AS event_count, count(*) FILTER (page = 'NextSong') AS play_count,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artist_count,
       first(page ORDER BY ts, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
