WITH gaps AS (
    SELECT userid, ts,
           ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTE AS after_silence
    FROM {{dated_listens}}
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY userid ORDER BY ts) AS spell_no
    FROM gaps
)
SELECT userid AS user_id, min(ts) AS first_play, max(ts) AS last_play, count(*) AS play_count
FROM numbered
GROUP BY userid, spell_no
