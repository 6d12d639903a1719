-- over: clean_master
-- Net obligations per awarding agency, rows without an agency as one null group.
SELECT awarding_agency_name,
       CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
FROM master
GROUP BY awarding_agency_name
