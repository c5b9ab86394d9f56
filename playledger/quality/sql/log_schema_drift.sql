WITH objects AS MATERIALIZED (
    SELECT CAST(substr(file_path, 9, 10) AS DATE) AS file_date, line_text,
           count(*) OVER (PARTITION BY substr(file_path, 9, 10)) AS object_count
    FROM log_lines
    WHERE json_valid(line_text) AND regexp_matches(line_text, '^\s*[{]')
),
members AS (SELECT *, unnest(json_keys(line_text)) AS json_key FROM objects)
SELECT file_date, json_key,
       json_key IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length',
                    'level', 'location', 'method', 'page', 'registration', 'sessionId', 'song',
                    'status', 'ts', 'userAgent', 'userId') AS in_manifest,
       count(*) AS present_count,
       count(*) FILTER (json_type(line_text, '/' || json_key) = 'NULL') AS null_count,
       object_count - count(*) AS absent_count
FROM members
GROUP BY file_date, json_key, object_count
