-- over: clean_master
-- Net obligations and rows per place-of-performance state and fiscal year, with the year's share.
SELECT primary_place_of_performance_state_code, primary_place_of_performance_state_name,
       source_fiscal_year, total_obligation, row_count,
       CASE WHEN sum(total_obligation) OVER w <> 0
            THEN 100.0 * total_obligation::DOUBLE / (sum(total_obligation) OVER w)::DOUBLE END AS share_of_year_pct
FROM (
    SELECT primary_place_of_performance_state_code,
           min(primary_place_of_performance_state_name) AS primary_place_of_performance_state_name,
           source_fiscal_year,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           count(*) AS row_count
    FROM master
    GROUP BY primary_place_of_performance_state_code, source_fiscal_year
)
WINDOW w AS (PARTITION BY source_fiscal_year)
