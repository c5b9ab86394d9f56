SELECT ts AS start_time, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(week(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year, CAST(dayofweek(ts) AS VARCHAR) AS weekday
FROM staging_events
WHERE ts IS NOT NULL
