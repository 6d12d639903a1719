-- over: clean_master
-- Net obligations between recipients' states and the states where the work is performed.
SELECT source_fiscal_year, recipient_state_name, primary_place_of_performance_state_name,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS row_count,
       recipient_state_name <> primary_place_of_performance_state_name AS out_of_state
FROM master
GROUP BY ALL
