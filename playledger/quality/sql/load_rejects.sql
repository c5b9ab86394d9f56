SELECT source, file_path, reason, bad_column AS column_name, raw_text
FROM {{checked_records}}
WHERE reason IS NOT NULL
