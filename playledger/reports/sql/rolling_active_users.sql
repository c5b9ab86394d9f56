WITH visits AS (
    SELECT DISTINCT userid, CAST(ts AS DATE) AS visit
    FROM staging_events
    WHERE userid <> '' AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT userid) FILTER (visit = activity_date) AS users_1d,
       count(DISTINCT userid) FILTER (visit > activity_date - 7) AS users_7d,
       count(DISTINCT userid) AS users_28d
FROM (SELECT DISTINCT visit AS activity_date FROM visits)
JOIN visits ON visit BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
