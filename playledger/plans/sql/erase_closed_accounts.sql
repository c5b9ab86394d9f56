WITH closed AS (SELECT userid FROM staging_events WHERE page = 'CloseAccount' AND userid <> ''),
personal AS (
    SELECT 'staging_events' AS table_name, userid AS user_id FROM staging_events
    UNION ALL SELECT 'songplays', user_id FROM {{facts}}
    UNION ALL SELECT 'users', user_id FROM {{build_users}}
    UNION ALL SELECT 'rejected_songplays', user_id
              FROM (SELECT * FROM {{songplay_pairs}} EXCEPT ALL SELECT * FROM {{facts}})
),
judged AS (SELECT *, coalesce(user_id NOT IN (FROM closed), true) AS stays FROM personal)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT nullif(user_id, '')) AS users_before,
       count(DISTINCT nullif(user_id, '')) FILTER (stays) AS users_after
FROM (VALUES ('staging_events'), ('songplays'), ('users'), ('rejected_songplays')) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'staging_songs', count(*), count(*), NULL, NULL FROM staging_songs
UNION ALL
SELECT table_name, row_count, row_count, NULL, NULL FROM {{table_row_counts}}
WHERE table_name IN ('songs', 'artists', 'time')
