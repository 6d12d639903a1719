-- over: clean_master
-- Agency share of the grand net total (null agency in the denominator only), rank and running share.
SELECT CAST(rank AS INTEGER) AS rank, awarding_agency_name, total_obligation, share_pct,
       sum(share_pct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM (
    SELECT awarding_agency_name, total_obligation,
           row_number() OVER (ORDER BY total_obligation DESC, awarding_agency_name) AS rank,
           CASE WHEN grand <> 0 THEN 100.0 * total_obligation::DOUBLE / grand::DOUBLE END AS share_pct
    FROM (
        SELECT awarding_agency_name,
               CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
               sum(coalesce(sum(federal_action_obligation), 0)) OVER () AS grand
        FROM master
        GROUP BY awarding_agency_name
    )
    WHERE awarding_agency_name IS NOT NULL
)
