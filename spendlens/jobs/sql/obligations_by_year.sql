-- over: clean_master
-- Net obligations and rows per source fiscal year.
SELECT source_fiscal_year,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS row_count
FROM master
GROUP BY source_fiscal_year
