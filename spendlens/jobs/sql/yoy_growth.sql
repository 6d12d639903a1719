-- over: clean_master
-- Yearly net total over the full year range and its percent growth over the previous year.
SELECT source_fiscal_year, total_obligation,
       CASE WHEN lag(total_obligation) OVER (ORDER BY source_fiscal_year) > 0
            THEN 100.0 * (total_obligation::DOUBLE - lag(total_obligation) OVER (ORDER BY source_fiscal_year)::DOUBLE)
                 / lag(total_obligation) OVER (ORDER BY source_fiscal_year)::DOUBLE END AS yoy_growth_pct
FROM (
    SELECT y.source_fiscal_year, CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM (SELECT CAST(unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS INTEGER) AS source_fiscal_year FROM master) y
    LEFT JOIN master m USING (source_fiscal_year)
    GROUP BY y.source_fiscal_year
)
