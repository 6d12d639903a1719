-- Extract files of known folders whose name matches FY2021_All_Contracts_Full_*.csv.
SELECT f.file_path, f.folder_name, CAST(d.fiscal_year AS INTEGER) AS fiscal_year, f.byte_size
FROM extract_files f JOIN extract_folders d USING (folder_name)
WHERE split_part(f.file_path, '/', -1) LIKE 'FY2021\_All\_Contracts\_Full\_%.csv' ESCAPE '\'
