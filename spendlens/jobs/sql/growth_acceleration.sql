-- over: clean_master
-- Change of the yearly growth rate in percentage points and its direction.
WITH yearly AS (
    SELECT y.source_fiscal_year, CAST(coalesce(sum(m.federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM (SELECT CAST(unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS INTEGER) AS source_fiscal_year FROM master) y
    LEFT JOIN master m USING (source_fiscal_year)
    GROUP BY y.source_fiscal_year
),
growth AS (
    SELECT source_fiscal_year,
           CASE WHEN lag(total_obligation) OVER (ORDER BY source_fiscal_year) > 0
                THEN 100.0 * (total_obligation::DOUBLE - (lag(total_obligation) OVER (ORDER BY source_fiscal_year))::DOUBLE)
                     / (lag(total_obligation) OVER (ORDER BY source_fiscal_year))::DOUBLE END AS g
    FROM yearly
),
accel AS (
    SELECT source_fiscal_year, g - lag(g) OVER (ORDER BY source_fiscal_year) AS acceleration_pp
    FROM growth
)
SELECT source_fiscal_year, acceleration_pp,
       CASE WHEN acceleration_pp > 0 THEN 'accelerating'
            WHEN acceleration_pp < 0 THEN 'slowing'
            WHEN acceleration_pp = 0 THEN 'steady' END AS trend
FROM accel
