SELECT DISTINCT * FROM {{build_time}} WHERE start_time IN (SELECT start_time FROM {{facts}})
