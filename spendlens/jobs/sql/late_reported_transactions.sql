-- over: clean_master
-- Rows and net obligations filed under another fiscal year than their action date's.
SELECT source_fiscal_year, action_fy, CAST(source_fiscal_year - action_fy AS INTEGER) AS lag_years,
       count(*) AS rows,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
FROM (
    SELECT *, CAST(year(action_date) + CASE WHEN month(action_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS action_fy
    FROM master
    WHERE action_date IS NOT NULL
)
WHERE action_fy <> source_fiscal_year
GROUP BY source_fiscal_year, action_fy
