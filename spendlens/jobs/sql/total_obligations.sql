-- over: clean_master
-- Net total and row count of the master.
SELECT CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS row_count
FROM master
