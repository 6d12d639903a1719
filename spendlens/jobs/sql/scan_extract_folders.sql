-- Files of known folders with the folder year, header, data flag and header group.
WITH listed AS (
    SELECT f.file_path, f.folder_name, CAST(d.fiscal_year AS INTEGER) AS fiscal_year, f.header_line,
           f.header_line IS NOT NULL AND f.file_path LIKE '%.csv' AS is_data
    FROM extract_files f JOIN extract_folders d USING (folder_name)
),
groups AS (
    SELECT header_line, CAST(dense_rank() OVER (ORDER BY header_line) AS INTEGER) AS header_group
    FROM (SELECT DISTINCT header_line FROM listed WHERE is_data)
)
SELECT l.file_path, l.folder_name, l.fiscal_year, l.header_line, l.is_data,
       CASE WHEN l.is_data THEN g.header_group END AS header_group
FROM listed l LEFT JOIN groups g USING (header_line)
