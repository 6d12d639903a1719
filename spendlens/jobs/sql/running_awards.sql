-- over: clean_master
-- Counts every day of every award, then joins neighbouring days with equal counts.
WITH awards AS (
    SELECT recipient_name, contract_award_unique_key,
        min(period_of_performance_start_date) AS first_day, max(period_of_performance_current_end_date) AS last_day
    FROM master
    WHERE recipient_name IS NOT NULL AND contract_award_unique_key IS NOT NULL
        AND period_of_performance_current_end_date >= period_of_performance_start_date
    GROUP BY ALL
),
days AS (
    SELECT recipient_name, day, count(*) AS n
    FROM (SELECT recipient_name, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM awards)
    GROUP BY ALL
),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY recipient_name, n ORDER BY day)::INTEGER AS island FROM days
)
SELECT recipient_name, min(day) AS from_date, max(day) AS to_date, n AS running_awards,
    n = max(n) OVER (PARTITION BY recipient_name) AS is_peak
FROM islands
GROUP BY recipient_name, n, island
