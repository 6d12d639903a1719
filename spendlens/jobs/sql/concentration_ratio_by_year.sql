-- over: clean_master
-- CR-1, CR-4 and CR-10 of each source year: share of the year's net total held by its n largest agencies.
WITH totals AS (
    SELECT source_fiscal_year, awarding_agency_name, coalesce(sum(federal_action_obligation), 0) AS total
    FROM master
    GROUP BY ALL
),
named AS (
    SELECT *, row_number() OVER (PARTITION BY source_fiscal_year ORDER BY total DESC, awarding_agency_name) AS rank
    FROM totals
    WHERE awarding_agency_name IS NOT NULL
)
SELECT y.source_fiscal_year, CAST(n.n AS INTEGER) AS n,
       CASE WHEN y.grand <> 0 THEN 100.0 * coalesce((SELECT sum(total) FROM named r WHERE r.source_fiscal_year = y.source_fiscal_year AND r.rank <= n.n), 0)::DOUBLE / y.grand::DOUBLE END AS cr_pct
FROM (SELECT source_fiscal_year, sum(total) AS grand FROM totals GROUP BY source_fiscal_year) y
CROSS JOIN (SELECT unnest([1, 4, 10]) AS n) n
