-- over: clean_master
-- Data columns of the master without a single non-null value.
WITH value_counts AS (
    SELECT coalesce(sum(CASE WHEN COLUMNS(* EXCLUDE (record_id, source_file)) IS NOT NULL THEN 1 ELSE 0 END), 0) FROM master
),
per_column AS (
    UNPIVOT value_counts ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT column_name FROM per_column WHERE non_null = 0
