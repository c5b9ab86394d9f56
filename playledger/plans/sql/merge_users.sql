WITH stored AS (SELECT * EXCLUDE (event_count) FROM {{latest_users}}),
all_events AS (SELECT * FROM staging_events UNION ALL SELECT * FROM {{load_staging_events}}),
merged AS (
    WITH staging_events AS (SELECT * FROM all_events)
    SELECT * EXCLUDE (event_count) FROM {{latest_users}}
)
SELECT merged.*,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS outcome
FROM merged LEFT JOIN stored ON merged.user_id = stored.user_id
