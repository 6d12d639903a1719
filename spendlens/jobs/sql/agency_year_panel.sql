-- over: clean_master
-- Every non-null agency in every year from the first to the last source year, missing years 0.
SELECT a.awarding_agency_name, y.source_fiscal_year,
       CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(m.source_fiscal_year) AS row_count
FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
CROSS JOIN (SELECT CAST(unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS INTEGER) AS source_fiscal_year FROM master) y
LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
GROUP BY ALL
