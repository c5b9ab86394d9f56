WITH staging_events AS {{load_staging_events}},
staging_songs AS {{load_staging_songs}}
SELECT * FROM {{load_staging}}
UNION ALL
SELECT table_name, offered_rows - violating_rows, violating_rows FROM {{star_offers}}
