"""Column lists and types of the contract transaction tables.

The kept, lean and per-type column lists below are the data model of the cleaned tables: every
raw extract is projected onto ``KEPT_COLUMNS``; the lean tables hold ``LEAN_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_ID = "record_id"
SOURCE_FILE = "source_file"
SOURCE_YEAR = "source_fiscal_year"
KEY = "contract_transaction_unique_key"
AWARD_KEY = "contract_award_unique_key"
AGENCY = "awarding_agency_name"
SUB_AGENCY = "awarding_sub_agency_name"
RECIPIENT = "recipient_name"
# An identifier of the extracts that is not among the kept columns.
RECIPIENT_ID = "recipient_uei"
AMOUNT = "federal_action_obligation"
ACTION_DATE = "action_date"
STATED_YEAR = "action_date_fiscal_year"
PLACE_STATE_CODE = "primary_place_of_performance_state_code"
PLACE_STATE_NAME = "primary_place_of_performance_state_name"
PERIOD_START = "period_of_performance_start_date"
PERIOD_END = "period_of_performance_current_end_date"
OFFICE = "awarding_office_name"
MODIFICATION = "modification_number"
SET_ASIDE = "type_of_set_aside"

# The 38 columns kept from every raw extract file, in their standard order.
KEPT_COLUMNS = [
    "contract_transaction_unique_key",
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "transaction_number",
    "federal_action_obligation",
    "total_dollars_obligated",
    "base_and_exercised_options_value",
    "current_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "awarding_agency_name",
    "awarding_sub_agency_name",
    "awarding_office_name",
    "funding_agency_name",
    "funding_sub_agency_name",
    "recipient_name",
    "recipient_parent_name",
    "recipient_state_code",
    "recipient_state_name",
    "primary_place_of_performance_state_code",
    "primary_place_of_performance_state_name",
    "award_type",
    "award_type_code",
    "type_of_contract_pricing",
    "transaction_description",
    "product_or_service_code",
    "product_or_service_code_description",
    "naics_code",
    "naics_description",
    "extent_competed",
    "type_of_set_aside",
    "number_of_offers_received",
    "contracting_officers_determination_of_business_size",
    "usaspending_permalink",
    "last_modified_date",
]

# Columns parsed as money (decimal cents), whole numbers, calendar dates and instants.
MONEY_COLUMNS = [
    "federal_action_obligation",
    "total_dollars_obligated",
    "base_and_exercised_options_value",
    "current_total_value_of_award",
]
INTEGER_COLUMNS = ["action_date_fiscal_year", "number_of_offers_received"]
DATE_COLUMNS = [
    "action_date",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
]
TIMESTAMP_COLUMNS = ["last_modified_date"]
PARSED_COLUMNS = MONEY_COLUMNS + INTEGER_COLUMNS + DATE_COLUMNS + TIMESTAMP_COLUMNS
TEXT_COLUMNS = [c for c in KEPT_COLUMNS if c not in PARSED_COLUMNS]

# The lean analysis table: 27 kept columns with the source fiscal year after the stated one.
LEAN_COLUMNS = [
    "contract_transaction_unique_key",
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "federal_action_obligation",
    "total_dollars_obligated",
    "action_date",
    "action_date_fiscal_year",
    "source_fiscal_year",
    "awarding_agency_name",
    "awarding_sub_agency_name",
    "awarding_office_name",
    "funding_agency_name",
    "funding_sub_agency_name",
    "recipient_name",
    "recipient_state_name",
    "primary_place_of_performance_state_name",
    "award_type",
    "type_of_contract_pricing",
    "transaction_description",
    "product_or_service_code",
    "product_or_service_code_description",
    "naics_code",
    "naics_description",
    "extent_competed",
    "contracting_officers_determination_of_business_size",
    "usaspending_permalink",
    "last_modified_date",
]

MONEY_TYPE = DecimalType(20, 2)


def kept_type(name: str):
    """Spark type of a kept column after cleaning."""
    if name in MONEY_COLUMNS:
        return MONEY_TYPE
    if name in INTEGER_COLUMNS:
        return IntegerType()
    if name in DATE_COLUMNS:
        return DateType()
    if name in TIMESTAMP_COLUMNS:
        return TimestampType()
    return StringType()


# Full cleaned table: lineage columns, the kept columns typed, then the folder's fiscal year.
FULL_COLUMNS = [RECORD_ID, SOURCE_FILE] + KEPT_COLUMNS + [SOURCE_YEAR]
LEAN_TABLE_COLUMNS = [RECORD_ID] + LEAN_COLUMNS
# Data columns: everything but the lineage columns record_id and source_file.
FULL_DATA_COLUMNS = KEPT_COLUMNS + [SOURCE_YEAR]

CLEAN_SCHEMA = StructType(
    [StructField(RECORD_ID, LongType()), StructField(SOURCE_FILE, StringType())]
    + [StructField(c, kept_type(c)) for c in KEPT_COLUMNS]
    + [StructField(SOURCE_YEAR, IntegerType())]
)
LEAN_SCHEMA = StructType([CLEAN_SCHEMA[c] for c in LEAN_TABLE_COLUMNS])


def raw_schema(extra: list[str] | None = None) -> StructType:
    """All-text schema of a raw extract: lineage columns, kept columns and any extras."""
    names = [RECORD_ID, SOURCE_FILE] + KEPT_COLUMNS + list(extra or [])
    return StructType(
        [StructField(RECORD_ID, LongType())]
        + [StructField(n, StringType()) for n in names[1:]]
    )
