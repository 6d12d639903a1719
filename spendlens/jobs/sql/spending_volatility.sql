-- over: clean_master
-- Sample standard deviation of each agency's non-null year-over-year growth rates.
WITH panel AS (
    SELECT a.awarding_agency_name, y.source_fiscal_year,
           coalesce(sum(m.federal_action_obligation), 0)::DOUBLE AS total
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    CROSS JOIN (SELECT unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS source_fiscal_year FROM master) y
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
    GROUP BY ALL
),
growth AS (
    SELECT awarding_agency_name,
           CASE WHEN lag(total) OVER w > 0 THEN 100.0 * (total - lag(total) OVER w) / lag(total) OVER w END AS g
    FROM panel
    WINDOW w AS (PARTITION BY awarding_agency_name ORDER BY source_fiscal_year)
)
SELECT awarding_agency_name, count(g) AS growth_rates,
       CASE WHEN count(g) >= 2 THEN stddev_samp(g) END AS volatility_pp
FROM growth
GROUP BY awarding_agency_name
