-- over: clean_master
-- The ten largest recipients by net obligations, ties by name, with their rows.
SELECT CAST(row_number() OVER (ORDER BY total_obligation DESC, recipient_name) AS INTEGER) AS rank,
       recipient_name, total_obligation, transaction_rows
FROM (
    SELECT recipient_name,
           CAST(coalesce(sum(federal_action_obligation), 0) AS DECIMAL(30,2)) AS total_obligation,
           count(*) AS transaction_rows
    FROM master
    WHERE recipient_name IS NOT NULL
    GROUP BY recipient_name
)
QUALIFY rank <= 10
