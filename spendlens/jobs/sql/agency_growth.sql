-- over: clean_master
-- Each agency's year-over-year change and percent growth over the zero-filled agency-year panel.
WITH panel AS (
    SELECT a.awarding_agency_name, y.source_fiscal_year,
           CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    CROSS JOIN (SELECT CAST(unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS INTEGER) AS source_fiscal_year FROM master) y
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
    GROUP BY a.awarding_agency_name, y.source_fiscal_year
),
growth AS (
    SELECT awarding_agency_name, source_fiscal_year, total_obligation,
           lag(total_obligation) OVER w AS previous_total,
           CAST(total_obligation - lag(total_obligation) OVER w AS DECIMAL(31,2)) AS change,
           CASE WHEN lag(total_obligation) OVER w > 0
                THEN 100.0 * (total_obligation::DOUBLE - (lag(total_obligation) OVER w)::DOUBLE)
                     / (lag(total_obligation) OVER w)::DOUBLE END AS growth_pct
    FROM panel
    WINDOW w AS (PARTITION BY awarding_agency_name ORDER BY source_fiscal_year)
)
SELECT awarding_agency_name, source_fiscal_year, total_obligation, change, growth_pct
FROM growth
