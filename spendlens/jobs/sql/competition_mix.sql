-- over: clean_master
-- Net obligations, rows and share of the agency-year total per extent of competition.
SELECT awarding_agency_name, source_fiscal_year, extent_competed, total_obligation, row_count,
       CASE WHEN sum(total_obligation) OVER w <> 0
            THEN 100.0 * total_obligation::DOUBLE / (sum(total_obligation) OVER w)::DOUBLE END AS share_pct
FROM (
    SELECT awarding_agency_name, source_fiscal_year, extent_competed,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           count(*) AS row_count
    FROM master
    WHERE awarding_agency_name IS NOT NULL
    GROUP BY awarding_agency_name, source_fiscal_year, extent_competed
)
WINDOW w AS (PARTITION BY awarding_agency_name, source_fiscal_year)
