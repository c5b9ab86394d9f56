-- One row per non-blank delivered record and staging column: the value's text and whether it fits.
WITH records AS (
    SELECT 'log' AS source, file_path, line_no, line_text AS raw_text FROM log_lines
    UNION ALL
    SELECT 'song', file_path, 1, file_text FROM song_files
),
layouts(source, json_keys) AS (
    VALUES ('log', ['artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length',
                    'level', 'location', 'method', 'page', 'registration', 'sessionId', 'song',
                    'status', 'ts', 'userAgent', 'userId']),
           ('song', ['artist_id', 'artist_latitude', 'artist_location', 'artist_longitude',
                     'artist_name', 'duration', 'num_songs', 'song_id', 'title', 'year'])
),
cells AS (
    SELECT source, file_path, line_no, raw_text,
           CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*[{]')
                THEN raw_text END AS document,
           unnest(json_keys) AS json_key, generate_subscripts(json_keys, 1) AS ordinal
    FROM records JOIN layouts USING (source)
    WHERE trim(raw_text, ' ') <> ''
),
read AS (
    SELECT *, json_type(document, '$.' || json_key) AS kind,
           json_extract_string(document, '$.' || json_key) AS cell
    FROM cells
)
SELECT source, file_path, line_no, raw_text, document IS NULL AS malformed,
       lower(json_key) AS column_name, ordinal, cell,
       cell IS NULL OR coalesce(CASE
           WHEN json_key IN ('length', 'artist_latitude', 'artist_longitude', 'duration')
               THEN isfinite(TRY_CAST(cell AS DOUBLE))
           WHEN json_key IN ('registration', 'sessionId', 'status', 'ts', 'num_songs', 'year')
               THEN TRY_CAST(cell AS DOUBLE) = TRY_CAST(cell AS BIGINT)
           ELSE kind IN ('VARCHAR', 'BIGINT', 'UBIGINT')
       END, false) AS fits
FROM read
