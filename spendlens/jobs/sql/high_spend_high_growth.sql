-- over: clean_master
-- Agencies whose total and period growth are both at or above the median, with positive growth.
WITH years AS (
    SELECT min(source_fiscal_year) AS y0, max(source_fiscal_year) AS y1 FROM master
),
agency AS (
    SELECT a.awarding_agency_name,
           CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT y0 FROM years)), 0)::DOUBLE AS f,
           coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT y1 FROM years)), 0)::DOUBLE AS l
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name
    GROUP BY a.awarding_agency_name
),
growth AS (
    SELECT awarding_agency_name, total_obligation,
           CASE WHEN f > 0 THEN 100.0 * (l - f) / f END AS period_growth_pct
    FROM agency
),
cuts AS (
    SELECT quantile_cont(total_obligation::DOUBLE, 0.5) AS total_cut,
           quantile_cont(period_growth_pct, 0.5) AS growth_cut
    FROM growth
)
SELECT awarding_agency_name, total_obligation, period_growth_pct, total_cut, growth_cut,
       coalesce(total_obligation::DOUBLE >= total_cut AND period_growth_pct >= growth_cut AND period_growth_pct > 0, false) AS flagged
FROM growth, cuts
