WITH counted AS (
    SELECT 'songplays' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{songplay_id_sequence}}
    UNION ALL BY NAME
    SELECT 'users' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{build_users}}
    UNION ALL BY NAME
    SELECT 'songs' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{build_songs}}
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{build_artists}}
    UNION ALL BY NAME
    SELECT 'time' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{build_time}}
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE counts)
