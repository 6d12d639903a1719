-- over: clean_master
-- Rows of the full master in the clean table's column order.
SELECT record_id, source_file, contract_transaction_unique_key, contract_award_unique_key, award_id_piid, modification_number, transaction_number, federal_action_obligation, total_dollars_obligated, base_and_exercised_options_value, current_total_value_of_award, action_date, action_date_fiscal_year, period_of_performance_start_date, period_of_performance_current_end_date, awarding_agency_name, awarding_sub_agency_name, awarding_office_name, funding_agency_name, funding_sub_agency_name, recipient_name, recipient_parent_name, recipient_state_code, recipient_state_name, primary_place_of_performance_state_code, primary_place_of_performance_state_name, award_type, award_type_code, type_of_contract_pricing, transaction_description, product_or_service_code, product_or_service_code_description, naics_code, naics_description, extent_competed, type_of_set_aside, number_of_offers_received, contracting_officers_determination_of_business_size, usaspending_permalink, last_modified_date, source_fiscal_year
FROM master
