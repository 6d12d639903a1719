-- The cleaned full master: both extracts stacked by column name, every kept value trimmed
-- and not-available tokens nulled, typed columns parsed strictly, the folder's fiscal year
-- attached and the first row per transaction key kept within each file. Prefixed as a WITH
-- clause to the queries over `master`.
WITH raw AS (
    SELECT * FROM txn_extract
    UNION ALL BY NAME
    SELECT * FROM txn_extract_legacy
),
-- Each kept value trimmed of Unicode white space, not-available spellings as NULL.
trimmed AS (
    SELECT record_id, source_file,
        CASE WHEN trim(contract_transaction_unique_key, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(contract_transaction_unique_key, ws.chars) END AS contract_transaction_unique_key,
        CASE WHEN trim(contract_award_unique_key, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(contract_award_unique_key, ws.chars) END AS contract_award_unique_key,
        CASE WHEN trim(award_id_piid, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(award_id_piid, ws.chars) END AS award_id_piid,
        CASE WHEN trim(modification_number, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(modification_number, ws.chars) END AS modification_number,
        CASE WHEN trim(transaction_number, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(transaction_number, ws.chars) END AS transaction_number,
        CASE WHEN trim(federal_action_obligation, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(federal_action_obligation, ws.chars) END AS federal_action_obligation,
        CASE WHEN trim(total_dollars_obligated, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(total_dollars_obligated, ws.chars) END AS total_dollars_obligated,
        CASE WHEN trim(base_and_exercised_options_value, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(base_and_exercised_options_value, ws.chars) END AS base_and_exercised_options_value,
        CASE WHEN trim(current_total_value_of_award, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(current_total_value_of_award, ws.chars) END AS current_total_value_of_award,
        CASE WHEN trim(action_date, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(action_date, ws.chars) END AS action_date,
        CASE WHEN trim(action_date_fiscal_year, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(action_date_fiscal_year, ws.chars) END AS action_date_fiscal_year,
        CASE WHEN trim(period_of_performance_start_date, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(period_of_performance_start_date, ws.chars) END AS period_of_performance_start_date,
        CASE WHEN trim(period_of_performance_current_end_date, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(period_of_performance_current_end_date, ws.chars) END AS period_of_performance_current_end_date,
        CASE WHEN trim(awarding_agency_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(awarding_agency_name, ws.chars) END AS awarding_agency_name,
        CASE WHEN trim(awarding_sub_agency_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(awarding_sub_agency_name, ws.chars) END AS awarding_sub_agency_name,
        CASE WHEN trim(awarding_office_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(awarding_office_name, ws.chars) END AS awarding_office_name,
        CASE WHEN trim(funding_agency_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(funding_agency_name, ws.chars) END AS funding_agency_name,
        CASE WHEN trim(funding_sub_agency_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(funding_sub_agency_name, ws.chars) END AS funding_sub_agency_name,
        CASE WHEN trim(recipient_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(recipient_name, ws.chars) END AS recipient_name,
        CASE WHEN trim(recipient_parent_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(recipient_parent_name, ws.chars) END AS recipient_parent_name,
        CASE WHEN trim(recipient_state_code, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(recipient_state_code, ws.chars) END AS recipient_state_code,
        CASE WHEN trim(recipient_state_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(recipient_state_name, ws.chars) END AS recipient_state_name,
        CASE WHEN trim(primary_place_of_performance_state_code, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(primary_place_of_performance_state_code, ws.chars) END AS primary_place_of_performance_state_code,
        CASE WHEN trim(primary_place_of_performance_state_name, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(primary_place_of_performance_state_name, ws.chars) END AS primary_place_of_performance_state_name,
        CASE WHEN trim(award_type, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(award_type, ws.chars) END AS award_type,
        CASE WHEN trim(award_type_code, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(award_type_code, ws.chars) END AS award_type_code,
        CASE WHEN trim(type_of_contract_pricing, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(type_of_contract_pricing, ws.chars) END AS type_of_contract_pricing,
        CASE WHEN trim(transaction_description, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(transaction_description, ws.chars) END AS transaction_description,
        CASE WHEN trim(product_or_service_code, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(product_or_service_code, ws.chars) END AS product_or_service_code,
        CASE WHEN trim(product_or_service_code_description, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(product_or_service_code_description, ws.chars) END AS product_or_service_code_description,
        CASE WHEN trim(naics_code, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(naics_code, ws.chars) END AS naics_code,
        CASE WHEN trim(naics_description, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(naics_description, ws.chars) END AS naics_description,
        CASE WHEN trim(extent_competed, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(extent_competed, ws.chars) END AS extent_competed,
        CASE WHEN trim(type_of_set_aside, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(type_of_set_aside, ws.chars) END AS type_of_set_aside,
        CASE WHEN trim(number_of_offers_received, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(number_of_offers_received, ws.chars) END AS number_of_offers_received,
        CASE WHEN trim(contracting_officers_determination_of_business_size, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(contracting_officers_determination_of_business_size, ws.chars) END AS contracting_officers_determination_of_business_size,
        CASE WHEN trim(usaspending_permalink, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(usaspending_permalink, ws.chars) END AS usaspending_permalink,
        CASE WHEN trim(last_modified_date, ws.chars) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE trim(last_modified_date, ws.chars) END AS last_modified_date
    FROM raw, (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars) AS ws
),
typed AS (
    SELECT record_id, source_file,
        contract_transaction_unique_key AS contract_transaction_unique_key,
        contract_award_unique_key AS contract_award_unique_key,
        award_id_piid AS award_id_piid,
        modification_number AS modification_number,
        transaction_number AS transaction_number,
        CASE WHEN regexp_full_match(federal_action_obligation, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(federal_action_obligation AS DECIMAL(20,2)) END AS federal_action_obligation,
        CASE WHEN regexp_full_match(total_dollars_obligated, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(total_dollars_obligated AS DECIMAL(20,2)) END AS total_dollars_obligated,
        CASE WHEN regexp_full_match(base_and_exercised_options_value, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(base_and_exercised_options_value AS DECIMAL(20,2)) END AS base_and_exercised_options_value,
        CASE WHEN regexp_full_match(current_total_value_of_award, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(current_total_value_of_award AS DECIMAL(20,2)) END AS current_total_value_of_award,
        CASE WHEN regexp_full_match(action_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$') THEN CAST(try_strptime(CASE WHEN length(action_date) = 10 THEN action_date || ' 00:00:00' ELSE action_date END, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(action_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN CAST(try_strptime(action_date, '%m/%d/%Y') AS DATE) END AS action_date,
        CASE WHEN regexp_full_match(action_date_fiscal_year, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') AND TRY_CAST(action_date_fiscal_year AS DECIMAL(38,18)) = floor(TRY_CAST(action_date_fiscal_year AS DECIMAL(38,18))) AND TRY_CAST(action_date_fiscal_year AS DOUBLE) = TRY_CAST(action_date_fiscal_year AS DECIMAL(38,18))::DOUBLE THEN TRY_CAST(TRY_CAST(action_date_fiscal_year AS DECIMAL(38,18)) AS INTEGER) END AS action_date_fiscal_year,
        CASE WHEN regexp_full_match(period_of_performance_start_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$') THEN CAST(try_strptime(CASE WHEN length(period_of_performance_start_date) = 10 THEN period_of_performance_start_date || ' 00:00:00' ELSE period_of_performance_start_date END, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(period_of_performance_start_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN CAST(try_strptime(period_of_performance_start_date, '%m/%d/%Y') AS DATE) END AS period_of_performance_start_date,
        CASE WHEN regexp_full_match(period_of_performance_current_end_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$') THEN CAST(try_strptime(CASE WHEN length(period_of_performance_current_end_date) = 10 THEN period_of_performance_current_end_date || ' 00:00:00' ELSE period_of_performance_current_end_date END, '%Y-%m-%d %H:%M:%S') AS DATE) WHEN regexp_full_match(period_of_performance_current_end_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN CAST(try_strptime(period_of_performance_current_end_date, '%m/%d/%Y') AS DATE) END AS period_of_performance_current_end_date,
        awarding_agency_name AS awarding_agency_name,
        awarding_sub_agency_name AS awarding_sub_agency_name,
        awarding_office_name AS awarding_office_name,
        funding_agency_name AS funding_agency_name,
        funding_sub_agency_name AS funding_sub_agency_name,
        recipient_name AS recipient_name,
        recipient_parent_name AS recipient_parent_name,
        recipient_state_code AS recipient_state_code,
        recipient_state_name AS recipient_state_name,
        primary_place_of_performance_state_code AS primary_place_of_performance_state_code,
        primary_place_of_performance_state_name AS primary_place_of_performance_state_name,
        award_type AS award_type,
        award_type_code AS award_type_code,
        type_of_contract_pricing AS type_of_contract_pricing,
        transaction_description AS transaction_description,
        product_or_service_code AS product_or_service_code,
        product_or_service_code_description AS product_or_service_code_description,
        naics_code AS naics_code,
        naics_description AS naics_description,
        extent_competed AS extent_competed,
        type_of_set_aside AS type_of_set_aside,
        CASE WHEN regexp_full_match(number_of_offers_received, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') AND TRY_CAST(number_of_offers_received AS DECIMAL(38,18)) = floor(TRY_CAST(number_of_offers_received AS DECIMAL(38,18))) AND TRY_CAST(number_of_offers_received AS DOUBLE) = TRY_CAST(number_of_offers_received AS DECIMAL(38,18))::DOUBLE THEN TRY_CAST(TRY_CAST(number_of_offers_received AS DECIMAL(38,18)) AS INTEGER) END AS number_of_offers_received,
        contracting_officers_determination_of_business_size AS contracting_officers_determination_of_business_size,
        usaspending_permalink AS usaspending_permalink,
        CASE WHEN regexp_full_match(last_modified_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(([+-])([0-9]{2})(:([0-9]{2}))?)?$') THEN try_strptime(substr(last_modified_date, 1, 19), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(substr(last_modified_date, 20), '^[.]([0-9]{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) - to_minutes(CASE WHEN regexp_extract(substr(last_modified_date, 20), '([+-])([0-9]{2})(:([0-9]{2}))?$', 1) = '-' THEN -1 ELSE 1 END * (coalesce(TRY_CAST(nullif(regexp_extract(substr(last_modified_date, 20), '([+-])([0-9]{2})(:([0-9]{2}))?$', 2), '') AS INTEGER), 0) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(substr(last_modified_date, 20), '([+-])([0-9]{2})(:([0-9]{2}))?$', 4), '') AS INTEGER), 0))) END AS last_modified_date
    FROM trimmed
),
-- Folder fiscal year, then the first row (smallest record_id) per key within each file.
master AS (
    SELECT typed.*, CAST(f.fiscal_year AS INTEGER) AS source_fiscal_year
    FROM typed LEFT JOIN extract_folders f ON f.folder_name = split_part(typed.source_file, '/', 1)
    QUALIFY row_number() OVER (PARTITION BY typed.source_file, typed.contract_transaction_unique_key ORDER BY typed.record_id) = 1
)
