-- over: clean_master
-- Five largest non-null agencies of each source year, ties by name.
SELECT source_fiscal_year, CAST(rank AS INTEGER) AS rank, awarding_agency_name, total_obligation
FROM (
    SELECT source_fiscal_year, awarding_agency_name,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           row_number() OVER (PARTITION BY source_fiscal_year
                              ORDER BY coalesce(sum(federal_action_obligation), 0) DESC, awarding_agency_name) AS rank
    FROM master
    WHERE awarding_agency_name IS NOT NULL
    GROUP BY source_fiscal_year, awarding_agency_name
)
WHERE rank <= 5
