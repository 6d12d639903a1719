-- over: clean_master
-- The five master rows with the smallest record_id, numbered.
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS position, *
FROM master
QUALIFY position <= 5
