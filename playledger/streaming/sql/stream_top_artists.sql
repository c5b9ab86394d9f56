WITH windowed AS (
    SELECT artist_id,
           time_bucket(INTERVAL 6 HOUR, start_time)
               - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{facts}}
)
SELECT window_start,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, artist_id
       ) AS INTEGER) AS chart_position,
       artist_id, count(*) AS songplay_count
FROM windowed
GROUP BY window_start, artist_id
QUALIFY chart_position <= 10
