-- over: clean_master
-- Transactions above q3 * (q3 / q1)^1.5 of the positive amounts of their product or service code.
SELECT record_id, contract_transaction_unique_key, awarding_agency_name, recipient_name,
       product_or_service_code, federal_action_obligation, upper_limit,
       federal_action_obligation::DOUBLE / upper_limit AS times_limit
FROM (SELECT * FROM master WHERE federal_action_obligation > 0)
JOIN (
    SELECT product_or_service_code, q3 * pow(q3 / q1, 1.5) AS upper_limit
    FROM (
        SELECT product_or_service_code,
               quantile_cont(federal_action_obligation::DOUBLE, 0.25) AS q1,
               quantile_cont(federal_action_obligation::DOUBLE, 0.75) AS q3
        FROM master
        WHERE federal_action_obligation > 0
        GROUP BY product_or_service_code
    )
) USING (product_or_service_code)
WHERE federal_action_obligation::DOUBLE > upper_limit
