WITH step_1 AS (
    SELECT userid, min(ts) AS entered FROM {{dated_listens}} WHERE level = 'free' GROUP BY userid
),
step_2 AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.userid = s.userid AND page = 'Upgrade' AND ts > entered) AS viewed
    FROM step_1 s
),
step_3 AS (
    SELECT *, (SELECT min(ts) FROM staging_events e
               WHERE e.userid = s.userid AND page = 'ConfirmUpgrade' AND ts > viewed) AS confirmed
    FROM step_2 s
),
step_4 AS (
    SELECT *, (SELECT min(ts) FROM {{dated_listens}} e
               WHERE e.userid = s.userid AND level = 'paid' AND ts > confirmed) AS paid
    FROM step_3 s
)
SELECT CAST(date_trunc('week', entered) AS DATE) AS cohort_week, count(*) AS free_count,
       count(viewed) AS viewed_count, count(confirmed) AS confirmed_count,
       count(paid) AS paid_count,
       avg((epoch_us(confirmed) - epoch_us(entered)) / 3.6e9) AS mean_hours_to_confirm
FROM step_4
GROUP BY cohort_week
