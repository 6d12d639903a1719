-- over: clean_master
-- Share of each agency's obligations made in September, by fiscal year of the action date.
SELECT awarding_agency_name, action_fy, total_obligation, september_obligation,
       CASE WHEN total_obligation > 0 THEN 100.0 * september_obligation::DOUBLE / total_obligation::DOUBLE END AS september_pct
FROM (
    SELECT awarding_agency_name,
           CAST(year(action_date + INTERVAL 3 MONTH) AS INTEGER) AS action_fy,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           CAST(coalesce(sum(federal_action_obligation) FILTER (month(action_date) = 9), 0) AS DECIMAL(30,2)) AS september_obligation
    FROM master
    WHERE awarding_agency_name IS NOT NULL AND action_date IS NOT NULL
    GROUP BY ALL
)
