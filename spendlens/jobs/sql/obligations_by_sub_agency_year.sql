-- over: clean_master
-- Net obligations and rows per agency, sub-agency and source fiscal year.
SELECT awarding_agency_name, awarding_sub_agency_name, source_fiscal_year,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS row_count
FROM master
GROUP BY ALL
