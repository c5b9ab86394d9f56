WITH dated AS (
    SELECT *, CAST(year(start_time) AS INTEGER) AS year,
           CAST(month(start_time) AS INTEGER) AS month, CAST(day(start_time) AS INTEGER) AS day
    FROM {{facts}}
)
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS grain,
       year, month, day, count(*) AS songplay_count,
       count(DISTINCT nullif(user_id, '')) AS listener_count, count(DISTINCT song_id) AS song_count
FROM dated
GROUP BY ROLLUP (year, month, day)
