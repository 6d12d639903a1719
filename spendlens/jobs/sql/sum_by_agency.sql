-- over: clean_master
-- Net obligations per non-null awarding agency; null amounts count 0.
SELECT awarding_agency_name,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
FROM master
WHERE awarding_agency_name IS NOT NULL
GROUP BY awarding_agency_name
