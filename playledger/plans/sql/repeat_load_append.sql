-- The second run doubles staging, and fills the star from all of it once more.
WITH first_run AS (
    SELECT * FROM {{table_row_counts}}
    UNION ALL SELECT 'staging_events', count(*) FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
),
runs AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, table_name,
           row_count * CASE table_name WHEN 'songplays' THEN 5 WHEN 'songs' THEN 3
                                       WHEN 'time' THEN 3 ELSE 2 END
    FROM first_run
)
SELECT *, CASE WHEN table_name = 'songplays' THEN nullif(row_count, 0) - 1 END AS max_id FROM runs
