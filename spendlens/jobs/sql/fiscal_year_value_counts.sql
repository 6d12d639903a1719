-- over: clean_master
-- Rows per stated action fiscal year within each source fiscal year.
SELECT source_fiscal_year, action_date_fiscal_year, count(*) AS row_count
FROM master
GROUP BY ALL
