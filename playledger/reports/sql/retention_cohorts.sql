WITH weeks AS (
    SELECT userid, CAST(date_trunc('week', ts) AS DATE) AS week,
           min(week) OVER (PARTITION BY userid) AS cohort_week
    FROM {{dated_listens}}
),
cohorts AS (SELECT cohort_week, count(DISTINCT userid) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(DISTINCT userid) AS active_count, active_count / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
