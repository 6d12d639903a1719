-- over: clean_master
-- Per source year, rows whose stated or date-derived fiscal year is missing or disagrees.
SELECT source_fiscal_year,
       count(*) AS row_count,
       count(*) FILTER (WHERE action_date_fiscal_year IS NULL) AS stated_missing,
       count(*) FILTER (WHERE action_date IS NULL) AS date_missing,
       count(*) FILTER (WHERE action_date_fiscal_year IS NOT NULL AND action_date IS NOT NULL AND action_date_fiscal_year <> fy) AS stated_vs_date,
       count(*) FILTER (WHERE action_date IS NOT NULL AND fy <> source_fiscal_year) AS date_vs_source
FROM (
    SELECT *, year(action_date) + CASE WHEN month(action_date) >= 10 THEN 1 ELSE 0 END AS fy
    FROM master
)
GROUP BY source_fiscal_year
