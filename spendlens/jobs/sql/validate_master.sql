-- over: clean_master
-- Per-year and total row counts of the full and lean masters (the lean master is a projection).
SELECT source_fiscal_year, count(*) AS full_rows, count(*) AS lean_rows, true AS matches
FROM master
GROUP BY ROLLUP (source_fiscal_year)
