-- over: clean_master
-- The ten agencies with the highest first-to-last-year percent growth, first year above zero, ties by name.
WITH panel AS (
    SELECT a.awarding_agency_name, y.source_fiscal_year,
           CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    CROSS JOIN (SELECT CAST(unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS INTEGER) AS source_fiscal_year FROM master) y
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
    GROUP BY a.awarding_agency_name, y.source_fiscal_year
),
ends AS (
    SELECT p.awarding_agency_name,
           CAST(sum(p.total_obligation) FILTER (WHERE p.source_fiscal_year = (SELECT min(source_fiscal_year) FROM master)) AS DECIMAL(30,2)) AS first_total,
           CAST(sum(p.total_obligation) FILTER (WHERE p.source_fiscal_year = (SELECT max(source_fiscal_year) FROM master)) AS DECIMAL(30,2)) AS last_total
    FROM panel p
    GROUP BY p.awarding_agency_name
),
growth AS (
    SELECT awarding_agency_name, first_total, last_total,
           100.0 * (last_total::DOUBLE - first_total::DOUBLE) / first_total::DOUBLE AS period_growth_pct
    FROM ends
    WHERE first_total > 0
)
SELECT CAST(row_number() OVER (ORDER BY period_growth_pct DESC, awarding_agency_name) AS INTEGER) AS rank,
       awarding_agency_name, first_total, last_total, period_growth_pct
FROM growth
QUALIFY rank <= 10
