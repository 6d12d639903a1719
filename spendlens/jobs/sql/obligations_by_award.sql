-- over: clean_master
-- Net obligations, rows, action-date range and distinct agencies per award.
SELECT contract_award_unique_key,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
       count(*) AS transaction_rows,
       min(action_date) AS first_action_date,
       max(action_date) AS last_action_date,
       count(DISTINCT awarding_agency_name) AS agency_count
FROM master
GROUP BY contract_award_unique_key
