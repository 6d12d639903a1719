-- over: clean_master
-- Agency share of each source year's net total (null agency in the denominator only), rank and running share.
WITH totals AS (
    SELECT source_fiscal_year, awarding_agency_name,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM master
    GROUP BY source_fiscal_year, awarding_agency_name
),
grand AS (
    SELECT source_fiscal_year, sum(total_obligation) AS grand FROM totals GROUP BY source_fiscal_year
),
ranked AS (
    SELECT t.source_fiscal_year, t.awarding_agency_name, t.total_obligation,
           row_number() OVER (PARTITION BY t.source_fiscal_year ORDER BY t.total_obligation DESC, t.awarding_agency_name) AS rank,
           CASE WHEN g.grand <> 0 THEN 100.0 * t.total_obligation::DOUBLE / g.grand::DOUBLE END AS share_pct
    FROM totals t JOIN grand g USING (source_fiscal_year)
    WHERE t.awarding_agency_name IS NOT NULL
)
SELECT source_fiscal_year, awarding_agency_name, CAST(rank AS INTEGER) AS rank, total_obligation, share_pct,
       sum(share_pct) OVER (PARTITION BY source_fiscal_year ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM ranked
