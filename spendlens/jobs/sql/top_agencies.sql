-- over: clean_master
-- The ten largest agencies by net obligations, ties by name.
SELECT CAST(row_number() OVER (ORDER BY total_obligation DESC, awarding_agency_name) AS INTEGER) AS rank,
       awarding_agency_name, total_obligation
FROM (
    SELECT awarding_agency_name,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation
    FROM master
    WHERE awarding_agency_name IS NOT NULL
    GROUP BY awarding_agency_name
)
QUALIFY rank <= 10
