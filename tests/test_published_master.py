"""Reports over the published master equal those over the raw extracts, and read only the written table."""

import os
import re

import pytest

from oracle import normalized
from spendlens.jobs import cleaning, kpis, quality, spending, tables
from spendlens.operators.sample import hash_sample
from spendlens.plans.master import MASTER_SETTING, master
from spendlens.schema import KEY, RECORD_ID, SOURCE_FILE
from spendlens.session import table_location

REPORTS = [
    spending.top_agencies, spending.recipient_concentration, kpis.agency_share, kpis.kpi_summary_report,
    kpis.dashboard_mart, quality.missing_summary, quality.fiscal_year_consistency,
]


@pytest.fixture
def published(spark):
    yield lambda: spark.conf.set(MASTER_SETTING, "published")
    spark.conf.unset(MASTER_SETTING)


def test_reports_over_the_published_master(spark, odd, published):
    expected = [normalized(report(spark, odd).collect()) for report in REPORTS]
    folder = tables.built_master(spark, odd)
    published()
    assert [normalized(report(spark, odd).collect()) for report in REPORTS] == expected
    read = spending.sum_by_agency(spark, odd)
    assert {re.sub(r"^file:/*", "/", f).split("/full/")[0] for f in read.inputFiles()} == {re.sub(r"^file:/*", "/", folder)}
    # A rebuild starts from the extracts, not from the master it replaces.
    assert tables.built_master(spark, odd) != folder
    assert normalized(spending.top_agencies(spark, odd).collect()) == expected[0]


def test_no_published_master(spark, tmp_path, published):
    published()
    with pytest.raises(ValueError, match="no master"):
        master(spark, str(tmp_path))
    spark.conf.set(MASTER_SETTING, "elsewhere")
    with pytest.raises(ValueError, match="must be"):
        master(spark, str(tmp_path))


def test_written_masters_that_differ_are_reported(spark, sf001):
    folder = tables.built_master(spark, sf001)
    assert all(r.matches for r in quality.validate_master(spark, sf001).collect())
    lost = master(spark, sf001).where("source_fiscal_year = 2024").count()
    assert lost
    spark.read.parquet(f"{folder}/lean").where("source_fiscal_year = 2024").limit(0).drop("source_fiscal_year").write.mode(
        "overwrite"
    ).parquet(f"{folder}/lean/source_fiscal_year=2024")
    found = {r.source_fiscal_year: r for r in quality.validate_master(spark, sf001).collect()}
    assert (found[2024].full_rows, found[2024].lean_rows, found[2024].matches) == (lost, 0, False)
    assert not found[None].matches and found[2023].matches
    tables.built_master(spark, sf001)


@pytest.mark.parametrize("job, table", [(cleaning.rejected_value_report, "rejected_values"), (cleaning.duplicate_key_quarantine, "duplicate_keys")])
def test_quarantine_tables(spark, odd, job, table):
    found = job(spark, odd)
    path = table_location(spark, f"quarantine/{table}", odd)
    assert os.path.basename(path) == table
    assert normalized(found.collect()) == normalized(spark.read.parquet(path).collect()) != []


def test_only_drawn_rows_are_cleaned_as_a_whole(spark, odd, published, monkeypatch):
    expected = normalized(hash_sample(master(spark, odd), KEY, RECORD_ID, 40).collect())
    drawn_from = []
    monkeypatch.setattr(tables, "hash_sample", lambda df, *how: drawn_from.append(df) or hash_sample(df, *how))
    assert normalized(tables.sample_extract(spark, odd, 40).collect()) == expected
    assert drawn_from[0].columns == [SOURCE_FILE, RECORD_ID, KEY] and drawn_from[1].count() == 40
    tables.built_master(spark, odd)
    published()
    assert normalized(tables.sample_extract(spark, odd, 40).collect()) == expected
