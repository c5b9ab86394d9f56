WITH days AS (SELECT DISTINCT userid AS user_id, CAST(ts AS DATE) AS day FROM {{dated_listens}}),
marked AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS streak
    FROM days
),
streaks AS (
    SELECT user_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day
    FROM marked
    GROUP BY user_id, streak
)
SELECT user_id, CAST(sum(days) AS BIGINT) AS active_days, count(*) AS streak_count,
       max(days) AS longest_days, first(first_day ORDER BY days DESC, first_day) AS longest_start,
       first(last_day ORDER BY days DESC, first_day) AS longest_end
FROM streaks
GROUP BY user_id
