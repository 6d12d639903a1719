-- Header names of the data files mapped to standard snake-case column names.
SELECT file_path, CAST(position AS INTEGER) AS position, raw_name,
       replace(lower(trim(raw_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')), ' ', '_') AS column_name
FROM (
    SELECT file_path, generate_subscripts(string_split(header_line, ','), 1) AS position,
           unnest(string_split(header_line, ',')) AS raw_name
    FROM extract_files
    WHERE header_line IS NOT NULL AND file_path LIKE '%.csv'
)
