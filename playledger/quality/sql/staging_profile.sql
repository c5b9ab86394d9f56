WITH cells AS (
    SELECT 'staging_events' AS table_name, {
        'kind': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
        'different': count(DISTINCT COLUMNS(*)),
        'empty': count(CASE WHEN CAST(COLUMNS(*) AS VARCHAR) = '' THEN 1 END),
        'bytes': max(strlen(CAST(COLUMNS(*) AS VARCHAR)))
    } FROM staging_events
    UNION ALL BY NAME
    SELECT 'staging_songs' AS table_name, {
        'kind': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
        'different': count(DISTINCT COLUMNS(*)),
        'empty': count(CASE WHEN CAST(COLUMNS(*) AS VARCHAR) = '' THEN 1 END),
        'bytes': max(strlen(CAST(COLUMNS(*) AS VARCHAR)))
    } FROM staging_songs
)
SELECT table_name, column_name, s.rows AS row_count, s.rows - s.filled AS null_count,
       s.different AS distinct_count, if(s.kind = 'VARCHAR', s.empty, NULL) AS empty_count,
       if(s.kind = 'VARCHAR', s.bytes, NULL) AS max_bytes
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE s)
