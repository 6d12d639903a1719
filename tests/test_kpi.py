"""The worked KPI example: four agencies and a null agency over four fiscal years."""

import decimal

import pytest
from pyspark.sql import functions as F

from spendlens.operators import kpi
from spendlens.operators.aggregates import sum_by

YEARS = [2021, 2022, 2023, 2024]
PANEL = {
    "A": [100, 110, 121, "133.10"],
    "B": [50, 100, 50, 200],
    "C": [10, None, 20, 40],
    "D": [20, -10, 10, 10],
    None: [20, 20, 19, "16.90"],
}


@pytest.fixture(scope="module")
def master(spark):
    rows = []
    for agency, amounts in PANEL.items():
        for year, amount in zip(YEARS, amounts):
            if amount is None:
                continue
            # Two rows per agency-year whose amounts add up to the cell, one with a null amount.
            rows.append((agency, year, decimal.Decimal(str(amount))))
            rows.append((agency, year, None))
    return spark.createDataFrame(rows, "awarding_agency_name string, source_fiscal_year int, federal_action_obligation decimal(20,2)")


def _by(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_yearly(master):
    years = kpi.yearly_totals(kpi.agency_year_frame(master)).orderBy("source_fiscal_year").collect()
    assert [float(r.total_obligation) for r in years] == [200, 220, 220, 400]
    assert [r.yoy_growth_pct for r in years][:3] == [None, 10.0, 0.0]
    assert years[3].yoy_growth_pct == pytest.approx(81.818182, abs=1e-6)
    assert [r.change for r in years][0] is None and [float(r.change) for r in years[1:]] == [20, 0, 180]
    assert years[1].acceleration_pp is None
    assert years[2].acceleration_pp == pytest.approx(-10) and years[2].trend == "slowing"
    assert years[3].acceleration_pp == pytest.approx(81.818182, abs=1e-6) and years[3].trend == "accelerating"


def test_panel_fills_missing_years(master):
    panel = kpi.agency_panel(kpi.agency_year_frame(master))
    assert panel.count() == 16
    c = {r.source_fiscal_year: (float(r.total_obligation), r.row_count) for r in panel.where(F.col("awarding_agency_name") == "C").collect()}
    assert c[2022] == (0.0, 0)


def test_agency_growth_and_volatility(master):
    growth = kpi.agency_growth(kpi.agency_panel(kpi.agency_year_frame(master)))
    rates = {}
    for r in growth.orderBy("source_fiscal_year").collect():
        rates.setdefault(r.awarding_agency_name, []).append(r.growth_pct)
    assert rates["A"][1:] == pytest.approx([10, 10, 10])
    assert rates["B"][1:] == pytest.approx([100, -50, 300])
    assert rates["C"][1] == pytest.approx(-100) and rates["C"][2] is None and rates["C"][3] == pytest.approx(100)
    assert rates["D"][1] == pytest.approx(-150) and rates["D"][2] is None and rates["D"][3] == pytest.approx(0)
    vol = _by(kpi.volatility(growth), "awarding_agency_name", "volatility_pp")
    assert vol["A"] == pytest.approx(0, abs=1e-9)
    assert vol["B"] == pytest.approx(175.594229, abs=1e-6)
    assert vol["C"] == pytest.approx(141.421356, abs=1e-6)
    assert vol["D"] == pytest.approx(106.066017, abs=1e-6)
    sharp = kpi.sharp_changes(growth).groupBy("awarding_agency_name").count()
    assert _by(sharp, "awarding_agency_name", "count") == {"B": 3, "C": 2, "D": 1}


def test_period_measures(master):
    period = kpi.agency_period(kpi.agency_year_frame(master))
    inc = _by(period, "awarding_agency_name", "increase")
    assert {k: float(v) for k, v in inc.items()} == {"A": 33.10, "B": 150, "C": 30, "D": -10}
    g = _by(period, "awarding_agency_name", "period_growth_pct")
    assert g == pytest.approx({"A": 33.1, "B": 300, "C": 300, "D": -50})
    cagr = _by(period, "awarding_agency_name", "cagr_pct")
    assert cagr == pytest.approx({"A": 10, "B": 58.740105, "C": 58.740105, "D": -20.629947}, abs=1e-6)
    slope = _by(period, "awarding_agency_name", "slope")
    assert slope == pytest.approx({"A": 11.03, "B": 40, "C": 11, "D": -1})
    vs = kpi.growth_vs_overall(period)
    assert _by(vs, "awarding_agency_name", "outpaces") == {"A": False, "B": True, "C": True, "D": False}
    assert {r.overall_growth_pct for r in vs.collect()} == {100.0}
    flags = _by(kpi.high_spend_high_growth(period), "awarding_agency_name", "flagged")
    assert flags == {"A": False, "B": True, "C": False, "D": False}


def test_shares_and_concentration(master):
    shares = kpi.agency_shares(master)
    s = _by(shares, "awarding_agency_name", "share_pct")
    assert s == pytest.approx({"A": 44.625, "B": 38.461538, "C": 6.730769, "D": 2.884615}, abs=1e-6)
    cum = _by(shares, "rank", "cumulative_pct")
    assert cum[2] == pytest.approx(83.086538, abs=1e-6)
    cr = _by(kpi.concentration(shares, (1, 2, 10)), "n", "cr_pct")
    assert cr[2] == pytest.approx(83.086538, abs=1e-6)
    assert cr[10] == pytest.approx(92.701923, abs=1e-6)
    total = master.agg(F.sum("federal_action_obligation")).first()[0]
    assert float(total) == 1040


def test_review_priority(master):
    frame = kpi.agency_year_frame(master)
    period = kpi.agency_period(frame)
    vol = kpi.volatility(kpi.agency_growth(kpi.agency_panel(frame)))
    prio = kpi.review_priority(period, vol)
    score = _by(prio, "awarding_agency_name", "priority_score")
    assert score == pytest.approx({"A": 0.444444, "B": 0.777778, "C": 0.555556, "D": 0.111111}, abs=1e-6)
    assert _by(prio, "awarding_agency_name", "priority_rank") == {"B": 1, "C": 2, "A": 3, "D": 4}


def test_sum_by_null_handling(spark):
    df = spark.createDataFrame(
        [("A", decimal.Decimal(10)), ("A", decimal.Decimal(-3)), ("B", None), (None, decimal.Decimal(5))],
        "awarding_agency_name string, federal_action_obligation decimal(20,2)",
    )
    drop = _by(sum_by(df, ["awarding_agency_name"], keep_null=False), "awarding_agency_name", "total_obligation")
    assert {k: float(v) for k, v in drop.items()} == {"A": 7, "B": 0}
    keep = _by(sum_by(df, ["awarding_agency_name"]), "awarding_agency_name", "total_obligation")
    assert {k: float(v) for k, v in keep.items()} == {"A": 7, "B": 0, None: 5}


def test_bucketed_top_n_equals_single_stage(spark):
    import random

    from spendlens.operators.aggregates import top_n_per_group, top_n_per_group_bucketed

    rnd = random.Random(11)
    rows = [(y, f"r{i}", decimal.Decimal(rnd.choice([5, 10, 10, 20, rnd.randint(-50, 900)]))) for y in (1, 2) for i in range(400)]
    df = spark.createDataFrame(rows, "y int, name string, total_obligation decimal(30,2)")
    one = sorted(top_n_per_group(df, ["y"], "name", 10).collect())
    two = sorted(top_n_per_group_bucketed(df, ["y"], "name", 10, buckets=7).collect())
    assert one == two and len(one) == 20


def test_tied_priorities_go_by_name(spark):
    # Each agency has the three ranks in another order, so all scores are equal.
    rows = [("c", 1, 2.0, 3.0), ("b", 2, 3.0, 1.0), ("a", 3, 1.0, 2.0), ("z", 0, 0.0, 0.0), ("y", 9, 9.0, 9.0), ("x", 8, 8.0, 8.0), ("w", 7, 7.0, 7.0)]
    period = spark.createDataFrame([r[:3] for r in rows], "awarding_agency_name string, total_obligation long, period_growth_pct double")
    volatility = spark.createDataFrame([(r[0], r[3]) for r in rows], "awarding_agency_name string, volatility_pp double")
    ranked = kpi.review_priority(period, volatility).orderBy("priority_rank").collect()
    assert [r.awarding_agency_name for r in ranked] == ["y", "x", "w", "a", "b", "c", "z"]


def test_concentration_without_named_agencies(spark):
    rows = [(None, 2021, "5.00"), ("a", 2022, "3.00"), (None, 2022, "1.00")]
    df = spark.createDataFrame(rows, "awarding_agency_name string, source_fiscal_year int, a string")
    df = df.selectExpr("awarding_agency_name", "source_fiscal_year", "cast(a as decimal(20,2)) federal_action_obligation")
    found = kpi.concentration(kpi.agency_shares(df, by_year=True, unnamed=True), (1, 4), ["source_fiscal_year"])
    assert sorted(tuple(r) for r in found.collect()) == [(2021, 1, 0.0), (2021, 4, 0.0), (2022, 1, 75.0), (2022, 4, 75.0)]
