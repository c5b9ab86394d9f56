-- One row per non-blank delivered record, with the reason for rejecting it, if any.
SELECT source, file_path, line_no, raw_text,
       CASE WHEN malformed THEN 'malformed' WHEN NOT bool_and(fits) THEN 'bad_value' END AS reason,
       arg_min(column_name, ordinal) FILTER (NOT fits) AS bad_column,
       map_from_entries(list((column_name, cell))) AS cells
FROM {{record_cells}}
GROUP BY source, file_path, line_no, raw_text, malformed
