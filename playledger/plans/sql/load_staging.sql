SELECT table_name, count(file_path) - count(reason) AS row_count, count(reason) AS rejected_count
FROM (VALUES ('log', 'staging_events'), ('song', 'staging_songs')) targets(source, table_name)
LEFT JOIN {{checked_records}} USING (source)
GROUP BY table_name
