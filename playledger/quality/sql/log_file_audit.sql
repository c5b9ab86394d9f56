WITH files AS (
    SELECT file_path, CAST(substr(file_path, 9, 10) AS DATE) AS file_date, count(*) AS line_count,
           count(*) FILTER (trim(line_text, ' ') = '') AS blank_count
    FROM log_lines
    GROUP BY file_path
)
SELECT f.*, line_count - blank_count - count(l.file_path) AS rejected_count,
       count(l.file_path) AS loaded_count, count(l.file_path) - count(ts) AS undated_count,
       count(*) FILTER (CAST(ts AS DATE) < file_date) AS late_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM files f LEFT JOIN {{loaded_log_lines}} l ON l.file_path = f.file_path
GROUP BY f.file_path, file_date, line_count, blank_count
