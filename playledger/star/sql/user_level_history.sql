WITH levels AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM staging_events
    WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
),
changes AS (
    SELECT * FROM levels
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version_no, level,
       ts AS valid_from, lead(ts) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY ts)
