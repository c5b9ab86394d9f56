WITH items AS (
    SELECT DISTINCT userid AS user_id, sessionid AS session_id,
           TRY_CAST(iteminsession AS BIGINT) AS item
    FROM staging_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL
      AND regexp_full_match(iteminsession, '[0-9]{1,9}')
),
steps AS (
    SELECT *, lead(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS next_item
    FROM items
)
SELECT user_id, session_id, item + 1 AS first_missing, next_item - 1 AS last_missing,
       next_item - item - 1 AS missing_count
FROM steps
WHERE next_item > item + 1
