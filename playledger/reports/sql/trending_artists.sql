WITH weekly AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, artist_id,
           count(*) AS songplay_count
    FROM {{facts}}
    GROUP BY ALL
),
judged AS (
    SELECT *, (SELECT coalesce(sum(p.songplay_count), 0) / 4 FROM weekly p
               WHERE p.artist_id = w.artist_id
                 AND w.week_start - p.week_start BETWEEN 7 AND 28) AS baseline
    FROM weekly w
    WHERE 4 = (SELECT count(DISTINCT p.week_start) FROM weekly p
               WHERE w.week_start - p.week_start BETWEEN 7 AND 28)
)
SELECT * FROM judged WHERE songplay_count >= 10 AND songplay_count >= 2 * baseline
