-- over: clean_master
-- Keys held by two or more master rows, with files, years and amount variants (null is one variant).
SELECT contract_transaction_unique_key,
       count(*) AS rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT source_fiscal_year) AS years,
       count(DISTINCT federal_action_obligation) + max(CASE WHEN federal_action_obligation IS NULL THEN 1 ELSE 0 END) AS amount_variants,
       min(record_id) AS first_record_id
FROM master
WHERE contract_transaction_unique_key IS NOT NULL
GROUP BY contract_transaction_unique_key
HAVING count(*) >= 2
