-- over: clean_master
-- Per parsed column, each trimmed raw value that held data but did not parse, with its rows and first record.
SELECT column_name, raw_value, count(*) AS rows, min(record_id) AS first_record_id
FROM (
    SELECT 'federal_action_obligation' AS column_name, t.federal_action_obligation AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.federal_action_obligation IS NOT NULL AND y.federal_action_obligation IS NULL
    UNION ALL
    SELECT 'total_dollars_obligated' AS column_name, t.total_dollars_obligated AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.total_dollars_obligated IS NOT NULL AND y.total_dollars_obligated IS NULL
    UNION ALL
    SELECT 'base_and_exercised_options_value' AS column_name, t.base_and_exercised_options_value AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.base_and_exercised_options_value IS NOT NULL AND y.base_and_exercised_options_value IS NULL
    UNION ALL
    SELECT 'current_total_value_of_award' AS column_name, t.current_total_value_of_award AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.current_total_value_of_award IS NOT NULL AND y.current_total_value_of_award IS NULL
    UNION ALL
    SELECT 'action_date_fiscal_year' AS column_name, t.action_date_fiscal_year AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.action_date_fiscal_year IS NOT NULL AND y.action_date_fiscal_year IS NULL
    UNION ALL
    SELECT 'number_of_offers_received' AS column_name, t.number_of_offers_received AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.number_of_offers_received IS NOT NULL AND y.number_of_offers_received IS NULL
    UNION ALL
    SELECT 'action_date' AS column_name, t.action_date AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.action_date IS NOT NULL AND y.action_date IS NULL
    UNION ALL
    SELECT 'period_of_performance_start_date' AS column_name, t.period_of_performance_start_date AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.period_of_performance_start_date IS NOT NULL AND y.period_of_performance_start_date IS NULL
    UNION ALL
    SELECT 'period_of_performance_current_end_date' AS column_name, t.period_of_performance_current_end_date AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.period_of_performance_current_end_date IS NOT NULL AND y.period_of_performance_current_end_date IS NULL
    UNION ALL
    SELECT 'last_modified_date' AS column_name, t.last_modified_date AS raw_value, t.record_id FROM trimmed t JOIN typed y USING (record_id)
    WHERE t.last_modified_date IS NOT NULL AND y.last_modified_date IS NULL
)
GROUP BY column_name, raw_value
