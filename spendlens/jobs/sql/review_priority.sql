-- over: clean_master
-- Oversight ranking: mean of the percent ranks of total spend, period growth and volatility.
WITH years AS (
    SELECT min(source_fiscal_year) AS y0, max(source_fiscal_year) AS y1 FROM master
),
agencies AS (
    SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL
),
panel AS (
    SELECT a.awarding_agency_name, y.source_fiscal_year,
           coalesce(sum(m.federal_action_obligation), 0)::DOUBLE AS total
    FROM agencies a
    CROSS JOIN (SELECT unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS source_fiscal_year FROM master) y
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name AND m.source_fiscal_year = y.source_fiscal_year
    GROUP BY ALL
),
growth AS (
    SELECT awarding_agency_name,
           CASE WHEN lag(total) OVER w > 0 THEN 100.0 * (total - lag(total) OVER w) / lag(total) OVER w END AS g
    FROM panel
    WINDOW w AS (PARTITION BY awarding_agency_name ORDER BY source_fiscal_year)
),
volatility AS (
    SELECT awarding_agency_name, CASE WHEN count(g) >= 2 THEN stddev_samp(g) END AS volatility_pp
    FROM growth
    GROUP BY awarding_agency_name
),
measures AS (
    SELECT p.awarding_agency_name,
           round(sum(p.total), 6) AS total_m,
           round(CASE WHEN sum(p.total) FILTER (WHERE p.source_fiscal_year = (SELECT y0 FROM years)) > 0
                      THEN 100.0 * (sum(p.total) FILTER (WHERE p.source_fiscal_year = (SELECT y1 FROM years))
                                    - sum(p.total) FILTER (WHERE p.source_fiscal_year = (SELECT y0 FROM years)))
                           / sum(p.total) FILTER (WHERE p.source_fiscal_year = (SELECT y0 FROM years)) END, 6) AS growth_m,
           round(any_value(v.volatility_pp), 6) AS volatility_m
    FROM panel p JOIN volatility v ON v.awarding_agency_name = p.awarding_agency_name
    GROUP BY p.awarding_agency_name
),
ranked AS (
    SELECT awarding_agency_name,
           percent_rank() OVER (ORDER BY total_m ASC NULLS FIRST) AS total_pr,
           percent_rank() OVER (ORDER BY growth_m ASC NULLS FIRST) AS growth_pr,
           percent_rank() OVER (ORDER BY volatility_m ASC NULLS FIRST) AS volatility_pr,
           rank() OVER (ORDER BY total_m ASC NULLS FIRST) + rank() OVER (ORDER BY growth_m ASC NULLS FIRST)
               + rank() OVER (ORDER BY volatility_m ASC NULLS FIRST) AS ranks
    FROM measures
)
SELECT awarding_agency_name, total_pr, growth_pr, volatility_pr,
       (total_pr + growth_pr + volatility_pr) / 3.0 AS priority_score,
       CAST(row_number() OVER (ORDER BY ranks DESC, awarding_agency_name ASC) AS INTEGER) AS priority_rank
FROM ranked
