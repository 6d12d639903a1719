-- over: clean_master
-- Net obligations and rows by agency and year with agency, year and grand subtotals.
SELECT awarding_agency_name, source_fiscal_year,
       grouping(awarding_agency_name) = 1 AS agency_rollup,
       grouping(source_fiscal_year) = 1 AS year_rollup,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS row_count
FROM master
GROUP BY CUBE (awarding_agency_name, source_fiscal_year)
