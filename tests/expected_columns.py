"""Column names and types every named query returns, in order."""

EXPECTED_COLUMNS = {
    "running_awards": [
        ("recipient_name", "string"),
        ("from_date", "date"),
        ("to_date", "date"),
        ("running_awards", "bigint"),
        ("is_peak", "boolean"),
    ],
    "spending_breaks": [
        ("awarding_agency_name", "string"),
        ("from_month", "date"),
        ("to_month", "date"),
        ("mean_obligation", "double"),
        ("change", "double"),
    ],
    "split_purchases": [
        ("awarding_office_name", "string"),
        ("recipient_name", "string"),
        ("first_date", "date"),
        ("last_date", "date"),
        ("order_count", "bigint"),
        ("total_obligation", "decimal(30,2)"),
        ("may_be_split", "boolean"),
    ],
    "shared_vendors": [
        ("source_fiscal_year", "int"),
        ("agency_a", "string"),
        ("agency_b", "string"),
        ("vendors_a", "bigint"),
        ("vendors_b", "bigint"),
        ("shared_vendors", "bigint"),
        ("shared_pct", "double"),
    ],
    "growth_drivers": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("dimension", "string"),
        ("dimension_value", "string"),
        ("before_obligation", "decimal(30,2)"),
        ("after_obligation", "decimal(30,2)"),
        ("change", "decimal(31,2)"),
        ("contribution_pct", "double"),
        ("driver_rank", "int"),
    ],
    "apply_delivery_to_master": [
        ("source_file", "string"),
        ("record_id", "bigint"),
        ("row_number", "bigint"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "delivery_revision_report": [
        ("source_fiscal_year", "int"),
        ("awarding_agency_name", "string"),
        ("before_obligation", "decimal(30,2)"),
        ("after_obligation", "decimal(30,2)"),
        ("change", "decimal(31,2)"),
        ("change_pct", "double"),
        ("before_rows", "bigint"),
        ("after_rows", "bigint"),
        ("added_rows", "bigint"),
        ("corrected_rows", "bigint"),
    ],
    "current_dashboard_totals": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("agency_rollup", "boolean"),
        ("year_rollup", "boolean"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "recipient_entities": [
        ("recipient_name", "string"),
        ("entity_name", "string"),
        ("name_count", "bigint"),
        ("total_obligation", "decimal(30,2)"),
        ("entity_obligation", "decimal(30,2)"),
    ],
    "recipient_state_flows": [
        ("source_fiscal_year", "int"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
        ("out_of_state", "boolean"),
    ],
    "unusual_transactions": [
        ("record_id", "bigint"),
        ("contract_transaction_unique_key", "string"),
        ("awarding_agency_name", "string"),
        ("recipient_name", "string"),
        ("product_or_service_code", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("upper_limit", "double"),
        ("times_limit", "double"),
    ],
    "year_end_surge": [
        ("awarding_agency_name", "string"),
        ("action_fy", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("september_obligation", "decimal(30,2)"),
        ("september_pct", "double"),
    ],
    "absolute_change": [
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("change", "decimal(31,2)"),
    ],
    "agency_growth": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("change", "decimal(31,2)"),
        ("growth_pct", "double"),
    ],
    "agency_scorecard": [
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("share_pct", "double"),
        ("increase", "decimal(31,2)"),
        ("period_growth_pct", "double"),
        ("outpaces", "boolean"),
        ("cagr_pct", "double"),
        ("slope", "double"),
        ("volatility_pp", "double"),
        ("sharp_years", "bigint"),
        ("flagged", "boolean"),
        ("priority_score", "double"),
        ("priority_rank", "int"),
    ],
    "agency_share": [
        ("rank", "int"),
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("share_pct", "double"),
        ("cumulative_pct", "double"),
    ],
    "agency_share_by_year": [
        ("source_fiscal_year", "int"),
        ("awarding_agency_name", "string"),
        ("rank", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("share_pct", "double"),
        ("cumulative_pct", "double"),
    ],
    "agency_year_panel": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "all_null_columns": [
        ("column_name", "string"),
    ],
    "amount_distribution": [
        ("source_fiscal_year", "int"),
        ("amounts", "bigint"),
        ("min_amount", "decimal(20,2)"),
        ("max_amount", "decimal(20,2)"),
        ("q1", "double"),
        ("median", "double"),
        ("q3", "double"),
        ("mean", "double"),
        ("stddev", "double"),
    ],
    "amount_quantiles_approx": [
        ("source_fiscal_year", "int"),
        ("prob", "double"),
        ("amount", "decimal(20,2)"),
    ],
    "append_batch_to_master": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "build_master_full": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "build_master_lean": [
        ("record_id", "bigint"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("source_fiscal_year", "int"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
    ],
    "clean_contract_files": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "coerce_amounts": [
        ("record_id", "bigint"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date_fiscal_year", "int"),
        ("number_of_offers_received", "int"),
    ],
    "coerce_dates": [
        ("record_id", "bigint"),
        ("action_date", "date"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("last_modified_date", "timestamp"),
    ],
    "column_profile": [
        ("column_name", "string"),
        ("data_type", "string"),
        ("null_count", "bigint"),
        ("rank", "int"),
    ],
    "concentration_ratio": [
        ("n", "int"),
        ("cr_pct", "double"),
    ],
    "concentration_ratio_by_year": [
        ("source_fiscal_year", "int"),
        ("n", "int"),
        ("cr_pct", "double"),
    ],
    "consolidate_fiscal_year": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "cross_file_duplicate_keys": [
        ("contract_transaction_unique_key", "string"),
        ("rows", "bigint"),
        ("files", "bigint"),
        ("years", "bigint"),
        ("amount_variants", "bigint"),
        ("first_record_id", "bigint"),
    ],
    "dashboard_mart": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("agency_rollup", "boolean"),
        ("year_rollup", "boolean"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "dedup_by_chunk": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "dedup_full_rows": [
        ("record_id", "bigint"),
        ("source_file", "string"),
    ],
    "dedup_global_by_key": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "drop_all_null_columns": [
        ("record_id", "bigint"),
        ("source_fiscal_year", "int"),
    ],
    "duplicate_key_quarantine": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("kept_record_id", "bigint"),
        ("same_payload", "boolean"),
    ],
    "export_master_csv": [
        ("record_id", "bigint"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("source_fiscal_year", "int"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
    ],
    "fastest_growing": [
        ("rank", "int"),
        ("awarding_agency_name", "string"),
        ("first_total", "decimal(30,2)"),
        ("last_total", "decimal(30,2)"),
        ("period_growth_pct", "double"),
    ],
    "fiscal_year_consistency": [
        ("source_fiscal_year", "int"),
        ("row_count", "bigint"),
        ("stated_missing", "bigint"),
        ("date_missing", "bigint"),
        ("stated_vs_date", "bigint"),
        ("date_vs_source", "bigint"),
    ],
    "fiscal_year_value_counts": [
        ("source_fiscal_year", "int"),
        ("action_date_fiscal_year", "int"),
        ("row_count", "bigint"),
    ],
    "growth_acceleration": [
        ("source_fiscal_year", "int"),
        ("acceleration_pp", "double"),
        ("trend", "string"),
    ],
    "growth_vs_overall": [
        ("awarding_agency_name", "string"),
        ("period_growth_pct", "double"),
        ("overall_growth_pct", "double"),
        ("gap_pp", "double"),
        ("outpaces", "boolean"),
    ],
    "harmonize_extract_headers": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("federal_action_obligation", "string"),
        ("action_date", "string"),
        ("awarding_agency_name", "string"),
        ("transaction_number", "string"),
        ("usaspending_permalink", "string"),
    ],
    "high_spend_high_growth": [
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("period_growth_pct", "double"),
        ("total_cut", "double"),
        ("growth_cut", "double"),
        ("flagged", "boolean"),
    ],
    "kpi_summary_report": [
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("change", "decimal(31,2)"),
        ("yoy_growth_pct", "double"),
        ("acceleration_pp", "double"),
        ("agencies", "bigint"),
        ("cr1_pct", "double"),
        ("cr4_pct", "double"),
        ("cr10_pct", "double"),
        ("top_agency", "string"),
    ],
    "largest_increases": [
        ("rank", "int"),
        ("awarding_agency_name", "string"),
        ("first_total", "decimal(30,2)"),
        ("last_total", "decimal(30,2)"),
        ("increase", "decimal(31,2)"),
    ],
    "late_reported_transactions": [
        ("source_fiscal_year", "int"),
        ("action_fy", "int"),
        ("lag_years", "int"),
        ("rows", "bigint"),
        ("total_obligation", "decimal(30,2)"),
    ],
    "missing_summary": [
        ("column_name", "string"),
        ("missing_count", "bigint"),
        ("missing_pct", "double"),
        ("rank", "int"),
    ],
    "multi_year_trend": [
        ("awarding_agency_name", "string"),
        ("cagr_pct", "double"),
        ("slope", "double"),
    ],
    "normalize_column_names": [
        ("file_path", "string"),
        ("position", "int"),
        ("raw_name", "string"),
        ("column_name", "string"),
    ],
    "nullify_na_tokens": [
        ("record_id", "bigint"),
        ("awarding_agency_name", "string"),
        ("recipient_parent_name", "string"),
        ("federal_action_obligation", "string"),
        ("contract_transaction_unique_key", "string"),
    ],
    "nullify_text_sentinels": [
        ("record_id", "bigint"),
        ("recipient_parent_name", "string"),
        ("awarding_agency_name", "string"),
        ("contract_transaction_unique_key", "string"),
    ],
    "award_modification_growth": [
        ("rank", "bigint"),
        ("contract_award_unique_key", "string"),
        ("base_obligation", "decimal(30,2)"),
        ("modification_obligation", "decimal(30,2)"),
        ("modification_rows", "bigint"),
        ("modification_count", "bigint"),
        ("modification_growth_pct", "double"),
    ],
    "funding_flows": [
        ("funding_agency_name", "string"),
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
        ("share_of_funder_pct", "double"),
    ],
    "state_obligations": [
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
        ("share_of_year_pct", "double"),
    ],
    "set_aside_mix": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("type_of_set_aside", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
        ("share_pct", "double"),
    ],
    "obligations_by_award": [
        ("contract_award_unique_key", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("transaction_rows", "bigint"),
        ("first_action_date", "date"),
        ("last_action_date", "date"),
        ("agency_count", "bigint"),
    ],
    "obligations_by_sub_agency_year": [
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "obligations_by_year": [
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "preview_rows": [
        ("position", "int"),
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "rejected_value_report": [
        ("column_name", "string"),
        ("raw_value", "string"),
        ("rows", "bigint"),
        ("first_record_id", "bigint"),
    ],
    "review_priority": [
        ("awarding_agency_name", "string"),
        ("total_pr", "double"),
        ("growth_pr", "double"),
        ("volatility_pr", "double"),
        ("priority_score", "double"),
        ("priority_rank", "int"),
    ],
    "sample_extract": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "scan_extract_folders": [
        ("file_path", "string"),
        ("folder_name", "string"),
        ("fiscal_year", "int"),
        ("header_line", "string"),
        ("is_data", "boolean"),
        ("header_group", "int"),
    ],
    "scan_files_by_pattern": [
        ("file_path", "string"),
        ("folder_name", "string"),
        ("fiscal_year", "int"),
        ("byte_size", "bigint"),
    ],
    "sharp_changes": [
        ("awarding_agency_name", "string"),
        ("source_fiscal_year", "int"),
        ("previous_total", "decimal(30,2)"),
        ("total_obligation", "decimal(30,2)"),
        ("growth_pct", "double"),
        ("direction", "string"),
    ],
    "spending_volatility": [
        ("awarding_agency_name", "string"),
        ("growth_rates", "bigint"),
        ("volatility_pp", "double"),
    ],
    "stream_ingest_extract_files": [
        ("record_id", "bigint"),
        ("source_file", "string"),
        ("contract_transaction_unique_key", "string"),
        ("contract_award_unique_key", "string"),
        ("award_id_piid", "string"),
        ("modification_number", "string"),
        ("transaction_number", "string"),
        ("federal_action_obligation", "decimal(20,2)"),
        ("total_dollars_obligated", "decimal(20,2)"),
        ("base_and_exercised_options_value", "decimal(20,2)"),
        ("current_total_value_of_award", "decimal(20,2)"),
        ("action_date", "date"),
        ("action_date_fiscal_year", "int"),
        ("period_of_performance_start_date", "date"),
        ("period_of_performance_current_end_date", "date"),
        ("awarding_agency_name", "string"),
        ("awarding_sub_agency_name", "string"),
        ("awarding_office_name", "string"),
        ("funding_agency_name", "string"),
        ("funding_sub_agency_name", "string"),
        ("recipient_name", "string"),
        ("recipient_parent_name", "string"),
        ("recipient_state_code", "string"),
        ("recipient_state_name", "string"),
        ("primary_place_of_performance_state_code", "string"),
        ("primary_place_of_performance_state_name", "string"),
        ("award_type", "string"),
        ("award_type_code", "string"),
        ("type_of_contract_pricing", "string"),
        ("transaction_description", "string"),
        ("product_or_service_code", "string"),
        ("product_or_service_code_description", "string"),
        ("naics_code", "string"),
        ("naics_description", "string"),
        ("extent_competed", "string"),
        ("type_of_set_aside", "string"),
        ("number_of_offers_received", "int"),
        ("contracting_officers_determination_of_business_size", "string"),
        ("usaspending_permalink", "string"),
        ("last_modified_date", "timestamp"),
        ("source_fiscal_year", "int"),
    ],
    "sum_by_agency": [
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
    ],
    "sum_by_agency_keep_null": [
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
    ],
    "table_shape": [
        ("table_name", "string"),
        ("row_count", "bigint"),
        ("column_count", "int"),
    ],
    "top_agencies": [
        ("rank", "int"),
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
    ],
    "top_agencies_by_year": [
        ("source_fiscal_year", "int"),
        ("rank", "int"),
        ("awarding_agency_name", "string"),
        ("total_obligation", "decimal(30,2)"),
    ],
    "top_recipients": [
        ("rank", "int"),
        ("recipient_name", "string"),
        ("total_obligation", "decimal(30,2)"),
        ("transaction_rows", "bigint"),
    ],
    "total_obligations": [
        ("total_obligation", "decimal(30,2)"),
        ("row_count", "bigint"),
    ],
    "trim_text": [
        ("record_id", "bigint"),
        ("contract_transaction_unique_key", "string"),
        ("awarding_agency_name", "string"),
        ("recipient_parent_name", "string"),
        ("transaction_description", "string"),
        ("federal_action_obligation", "string"),
    ],
    "validate_files": [
        ("source_file", "string"),
        ("source_fiscal_year", "int"),
        ("row_count", "bigint"),
        ("column_count", "int"),
        ("year_rows", "map<int,bigint>"),
        ("null_year_rows", "bigint"),
        ("top_agencies", "array<string>"),
    ],
    "validate_master": [
        ("source_fiscal_year", "int"),
        ("full_rows", "bigint"),
        ("lean_rows", "bigint"),
        ("matches", "boolean"),
    ],
    "validate_years": [
        ("source_fiscal_year", "int"),
        ("row_count", "bigint"),
        ("column_count", "int"),
        ("year_rows", "map<int,bigint>"),
        ("null_year_rows", "bigint"),
        ("top_agencies", "array<string>"),
    ],
    "yoy_growth": [
        ("source_fiscal_year", "int"),
        ("total_obligation", "decimal(30,2)"),
        ("yoy_growth_pct", "double"),
    ],
}

# Queries whose listed columns are examples: the result holds at least these.
AT_LEAST = {"trim_text", "nullify_text_sentinels", "nullify_na_tokens", "harmonize_extract_headers", "drop_all_null_columns"}
