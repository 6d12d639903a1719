-- over: clean_master
-- Count, extremes, exact quartiles, mean and sample deviation of non-null amounts per source year.
SELECT source_fiscal_year,
       count(federal_action_obligation) AS amounts,
       min(federal_action_obligation) AS min_amount,
       max(federal_action_obligation) AS max_amount,
       quantile_cont(federal_action_obligation::DOUBLE, 0.25) AS q1,
       quantile_cont(federal_action_obligation::DOUBLE, 0.5) AS median,
       quantile_cont(federal_action_obligation::DOUBLE, 0.75) AS q3,
       avg(federal_action_obligation::DOUBLE) AS mean,
       stddev_samp(federal_action_obligation::DOUBLE) AS stddev
FROM master
GROUP BY source_fiscal_year
