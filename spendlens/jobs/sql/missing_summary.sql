-- over: clean_master
-- Per data column of the master: missing values, their percent of all rows and a rank (most first, ties by name).
WITH null_counts AS (
    SELECT sum(CASE WHEN COLUMNS(* EXCLUDE (record_id, source_file)) IS NULL THEN 1 ELSE 0 END) FROM master
),
per_column AS (
    UNPIVOT null_counts ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       CASE WHEN t.n > 0 THEN 100.0 * missing_count::DOUBLE / t.n::DOUBLE END AS missing_pct,
       CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
FROM per_column, (SELECT count(*) AS n FROM master) t
