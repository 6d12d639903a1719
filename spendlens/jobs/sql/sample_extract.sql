-- over: clean_master
-- The 1000 master rows with the smallest md5('42' || key), ties by record_id.
SELECT * EXCLUDE (h)
FROM (SELECT *, md5('42' || coalesce(contract_transaction_unique_key, '')) AS h FROM master)
ORDER BY h, record_id
LIMIT 1000
