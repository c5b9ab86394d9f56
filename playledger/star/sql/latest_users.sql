SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
       ts AS last_seen, count(*) OVER (PARTITION BY userid) AS event_count
FROM staging_events
WHERE userid <> ''
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, firstname DESC, lastname DESC, gender DESC, level DESC
) = 1
