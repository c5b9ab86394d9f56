WITH all_events AS (
    SELECT *, false AS delivered FROM staging_events
    UNION ALL
    SELECT *, true FROM {{load_staging_events}}
),
plays AS (
    SELECT userid, ts, level, bool_or(delivered) AS delivered
    FROM all_events
    WHERE page = 'NextSong' AND ts IS NOT NULL
    GROUP BY userid, sessionid, iteminsession, ts, level
)
SELECT CAST(ts AS DATE) AS play_date, level, count(*) AS play_count,
       count(DISTINCT nullif(userid, '')) AS listener_count,
       bool_or(bool_or(delivered)) OVER (PARTITION BY CAST(ts AS DATE)) AS refreshed
FROM plays
GROUP BY CAST(ts AS DATE), level
