-- over: clean_master
-- Compound annual growth (both end years positive) and least-squares slope per agency over the panel.
WITH panel AS (
    SELECT a.awarding_agency_name, y.source_fiscal_year,
           coalesce(sum(m.federal_action_obligation), 0)::DOUBLE AS total
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    CROSS JOIN (SELECT unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS source_fiscal_year FROM master) y
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
    GROUP BY ALL
),
ends AS (
    SELECT awarding_agency_name, count(*) AS k,
           arg_min(total, source_fiscal_year) AS first_total, arg_max(total, source_fiscal_year) AS last_total,
           regr_slope(total, source_fiscal_year::DOUBLE) AS slope
    FROM panel
    GROUP BY awarding_agency_name
)
SELECT awarding_agency_name,
       CASE WHEN first_total > 0 AND last_total > 0 AND k > 1
            THEN 100.0 * (pow(last_total / first_total, 1.0 / (k - 1)) - 1) END AS cagr_pct,
       CASE WHEN k >= 2 THEN slope END AS slope
FROM ends
