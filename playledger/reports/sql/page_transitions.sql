WITH steps AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY userid, sessionid ORDER BY ts, page) AS to_page
    FROM (SELECT DISTINCT userid, sessionid, ts, page FROM staging_events)
    WHERE userid <> '' AND sessionid IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
)
SELECT from_page, to_page, count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS step_share
FROM steps
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
