-- over: clean_master
-- Rows of the lean master.
SELECT record_id, contract_transaction_unique_key, contract_award_unique_key, award_id_piid, modification_number, federal_action_obligation, total_dollars_obligated, action_date, action_date_fiscal_year, source_fiscal_year, awarding_agency_name, awarding_sub_agency_name, awarding_office_name, funding_agency_name, funding_sub_agency_name, recipient_name, recipient_state_name, primary_place_of_performance_state_name, award_type, type_of_contract_pricing, transaction_description, product_or_service_code, product_or_service_code_description, naics_code, naics_description, extent_competed, contracting_officers_determination_of_business_size, usaspending_permalink, last_modified_date
FROM master
