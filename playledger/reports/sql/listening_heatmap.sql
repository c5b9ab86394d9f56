SELECT CAST(cell // 24 AS VARCHAR) AS weekday, CAST(cell % 24 AS INTEGER) AS hour,
       count(start_time) AS songplay_count, count(*) FILTER (level = 'free') AS free_count,
       count(*) FILTER (level = 'paid') AS paid_count,
       count(DISTINCT nullif(user_id, '')) AS listener_count
FROM range(168) cells(cell)
LEFT JOIN {{facts}} ON dayofweek(start_time) * 24 + hour(start_time) = cell
GROUP BY cell
