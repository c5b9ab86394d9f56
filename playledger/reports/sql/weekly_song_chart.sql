WITH chart AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start,
           CAST(row_number() OVER (
               PARTITION BY week_start ORDER BY count(*) DESC, song_id
           ) AS INTEGER) AS chart_position,
           song_id, count(*) AS songplay_count
    FROM {{facts}}
    GROUP BY week_start, song_id
    QUALIFY chart_position <= 20
)
SELECT *,
       (SELECT chart_position FROM chart p
        WHERE p.song_id = c.song_id AND p.week_start = c.week_start - 7) AS previous_position,
       (SELECT CAST(count(*) AS INTEGER) FROM chart p
        WHERE p.song_id = c.song_id AND p.week_start <= c.week_start) AS weeks_on_chart
FROM chart c
