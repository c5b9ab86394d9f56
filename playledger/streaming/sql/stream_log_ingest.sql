SELECT file_path, CAST(ts AS DATE) AS event_date, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS play_count, max(ts) AS last_ts
FROM {{loaded_log_lines}}
GROUP BY ALL
