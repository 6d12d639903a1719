"""Validation reports, year consolidation, approximate quantiles and the yearly KPI report,
each checked against a brute-force version computed in plain Python from the same cleaned rows."""

import bisect
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.jobs import cleaning, kpis, quality, spending, tables
from spendlens.operators.validate import validate_groups
from spendlens.plans.master import master
from spendlens.plans.tables import read_full
from spendlens.schema import (
    AGENCY,
    AMOUNT,
    AWARD_KEY,
    INTEGER_COLUMNS,
    KEPT_COLUMNS,
    MONEY_COLUMNS,
    SOURCE_FILE,
    SOURCE_YEAR,
    STATED_YEAR,
)
from spendlens.session import table_location


def _rows(spark, data_dir):
    return [r.asDict() for r in master(spark, data_dir).collect()]


def _brute_validation(rows, group, top=5):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[g] for g in group), []).append(r)
    expected = {}
    for key, members in out.items():
        totals = {}
        for r in members:
            if r[AGENCY] is not None:
                totals[r[AGENCY]] = totals.get(r[AGENCY], Decimal(0)) + (r[AMOUNT] or Decimal(0))
        leaders = [a for a, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:top]]
        years = {}
        for r in members:
            if r[STATED_YEAR] is not None:
                years[r[STATED_YEAR]] = years.get(r[STATED_YEAR], 0) + 1
        expected[key] = {
            "row_count": len(members),
            "column_count": 1 + sum(any(r[c] is not None for r in members) for c in KEPT_COLUMNS),
            "year_rows": years,
            "null_year_rows": sum(r[STATED_YEAR] is None for r in members),
            "top_agencies": leaders,
        }
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("group", [[SOURCE_YEAR], [SOURCE_FILE, SOURCE_YEAR]])
def test_validation_report_matches_brute_force(spark, data_root, folder, group):
    data_dir = f"{data_root}/{folder}"
    expected = _brute_validation(_rows(spark, data_dir), group)
    got = {
        tuple(r[g] for g in group): {k: r[k] for k in expected[next(iter(expected))]}
        for r in validate_groups(master(spark, data_dir), group).collect()
    }
    assert got == expected


def test_validation_jobs_use_their_groups(spark, sf001):
    assert quality.validate_years(spark, sf001).columns[0] == SOURCE_YEAR
    assert quality.validate_files(spark, sf001).columns[:2] == [SOURCE_FILE, SOURCE_YEAR]


def test_consolidated_years_equal_master_years(spark, sf001):
    full = master(spark, sf001)
    years = sorted(r[0] for r in full.select(SOURCE_YEAR).distinct().collect())
    for year in years[-2:]:
        tables.consolidate_fiscal_year(spark, sf001, year)
    # Rerunning a year replaces its partition instead of adding to it.
    tables.consolidate_fiscal_year(spark, sf001, years[-1])
    written = read_full(spark, f"{table_location(spark, 'tables', sf001)}/years/full").where(
        F.col(SOURCE_YEAR).isin(years[-2:])
    )
    wanted = full.where(F.col(SOURCE_YEAR).isin(years[-2:]))
    assert written.count() == wanted.count()
    assert written.exceptAll(wanted).count() == 0 and wanted.exceptAll(written).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    values = {}
    for r in _rows(spark, data_dir):
        if r[AMOUNT] is not None:
            values.setdefault(r[SOURCE_YEAR], []).append(float(r[AMOUNT]))
    for v in values.values():
        v.sort()
    got = quality.amount_quantiles_approx(spark, data_dir).collect()
    assert len(got) == 5 * len(values)
    for r in got:
        s = values[r[SOURCE_YEAR]]
        n = len(s)
        x = float(r["amount"])
        lo, hi = bisect.bisect_left(s, x), bisect.bisect_right(s, x)
        assert lo < hi, "an approximate quantile is always one of the values"
        tol = math.ceil(n / 10_000) + 1
        target = r["prob"] * n
        assert lo - tol <= target <= hi + tol


def test_kpi_summary_agrees_with_single_kpis(spark, sf01):
    report = {r[SOURCE_YEAR]: r for r in kpis.kpi_summary_report(spark, sf01).collect()}
    growth = {r[SOURCE_YEAR]: r for r in kpis.yoy_growth(spark, sf01).collect()}
    accel = {r[SOURCE_YEAR]: r for r in kpis.growth_acceleration(spark, sf01).collect()}
    cr = {(r[SOURCE_YEAR], r["n"]): r["cr_pct"] for r in kpis.concentration_ratio_by_year(spark, sf01).collect()}
    leaders = {r[SOURCE_YEAR]: r[AGENCY] for r in kpis.agency_share_by_year(spark, sf01).collect() if r["rank"] == 1}
    agencies = {}
    for r in master(spark, sf01).select(SOURCE_YEAR, AGENCY).distinct().collect():
        if r[AGENCY] is not None:
            agencies[r[SOURCE_YEAR]] = agencies.get(r[SOURCE_YEAR], 0) + 1
    assert set(report) == set(growth)
    for year, r in report.items():
        assert r["total_obligation"] == growth[year]["total_obligation"]
        assert r["yoy_growth_pct"] == growth[year]["yoy_growth_pct"]
        assert r["acceleration_pp"] == accel[year]["acceleration_pp"]
        assert r["agencies"] == agencies.get(year, 0)
        assert r["top_agency"] == leaders.get(year)
        for n in (1, 4, 10):
            assert r[f"cr{n}_pct"] == pytest.approx(cr[(year, n)])


def test_awards_ranked_by_modifications(spark, sf001):
    totals = {}
    for r in _rows(spark, sf001):
        if r[AWARD_KEY] is not None:
            later = r["modification_number"] not in (None, "0")
            totals[r[AWARD_KEY]] = totals.get(r[AWARD_KEY], Decimal(0)) + (r[AMOUNT] or Decimal(0)) * later
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    got = spending.award_modification_growth(spark, sf001).orderBy("rank").collect()
    assert [(r["rank"], r[AWARD_KEY], r["modification_obligation"]) for r in got] == [(i, *kv) for i, kv in enumerate(ranked, 1)]


def test_each_value_is_trimmed_once(spark, tmp_path):
    columns = [*MONEY_COLUMNS, *INTEGER_COLUMNS]
    rows = spark.createDataFrame([(1, *[" 2.0 "] * len(columns))], ["record_id", *columns])
    rows.write.parquet(f"{tmp_path}/txn_extract.parquet")
    amounts = cleaning.coerce_amounts(spark, str(tmp_path))
    assert [float(v) for v in amounts.first()] == [1.0] + [2.0] * len(columns)
    assert amounts._jdf.queryExecution().optimizedPlan().toString().lower().count("trim(") == len(columns)
