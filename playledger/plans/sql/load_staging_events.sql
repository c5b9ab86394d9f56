SELECT * EXCLUDE (file_path) FROM {{loaded_log_lines}}
