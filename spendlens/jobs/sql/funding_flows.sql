-- over: clean_master
-- Net obligations per funding agency, different awarding agency and source year, with the share of
-- the funding agency's interagency total that year.
WITH flows AS (
    SELECT funding_agency_name, awarding_agency_name, source_fiscal_year,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           count(*) AS row_count
    FROM master
    WHERE funding_agency_name IS NOT NULL AND awarding_agency_name IS NOT NULL
      AND funding_agency_name <> awarding_agency_name
    GROUP BY funding_agency_name, awarding_agency_name, source_fiscal_year
)
SELECT funding_agency_name, awarding_agency_name, source_fiscal_year, total_obligation, row_count,
       CASE WHEN sum(total_obligation) OVER (PARTITION BY funding_agency_name, source_fiscal_year) <> 0
            THEN 100.0 * total_obligation::DOUBLE
                 / (sum(total_obligation) OVER (PARTITION BY funding_agency_name, source_fiscal_year))::DOUBLE END
           AS share_of_funder_pct
FROM flows
