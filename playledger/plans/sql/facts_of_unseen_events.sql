-- What incremental_songplays appends, without the id.
WITH unseen AS {{unseen_events}}
SELECT * FROM (WITH staging_events AS (SELECT * FROM unseen) SELECT * FROM {{facts}})
