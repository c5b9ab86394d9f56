-- What etl_files_to_star stores, without the id.
WITH staging_events AS {{load_staging_events}},
staging_songs AS {{load_staging_songs}}
SELECT * FROM {{facts}}
