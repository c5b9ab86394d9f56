WITH matched AS (
    SELECT ts, page = 'NextSong' AS is_play,
           (SELECT count(*) FROM staging_songs s
            WHERE e.page = 'NextSong' AND s.title = e.song AND s.artist_name = e.artist) AS matches
    FROM staging_events e
),
days AS (
    SELECT CAST(ts AS DATE) AS event_date, count(*) AS event_count,
           count(*) FILTER (is_play) AS play_count,
           count(*) FILTER (is_play AND matches = 0) AS unmatched_count,
           count(*) FILTER (matches = 1) AS single_count,
           count(*) FILTER (matches > 1) AS multiple_count, CAST(sum(matches) AS BIGINT) AS pairs
    FROM matched
    GROUP BY ALL
),
stored AS (SELECT CAST(start_time AS DATE) AS event_date, count(*) AS n FROM {{facts}} GROUP BY ALL)
SELECT days.* EXCLUDE (pairs), pairs - coalesce(n, 0) AS rejected_count,
       coalesce(n, 0) AS songplay_count
FROM days LEFT JOIN stored USING (event_date)
