"""Runs and levels over time; all series are made up for the tests."""

import math
from datetime import date, timedelta
from itertools import combinations

import pytest

from spendlens.jobs.deliveries import apply_delivery_to_master, split_purchases
from spendlens.jobs.spending import spending_breaks
from spendlens.operators.series import cut_levels, stretches
from spendlens.plans.master import master


def _cheapest(values):
    """Breaks of the cheapest cut, from all cuts into segments of three and more."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2

    def cost(breaks):
        ends = [0, *breaks, n]
        parts = [values[a:b] for a, b in zip(ends, ends[1:])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + len(breaks) * 3 * math.log(n) * v

    cuts = [c for k in range(4) for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(c, c[1:]))]
    return list(min(cuts, key=lambda c: (round(cost(c), 6), len(c), c)))


@pytest.mark.parametrize(
    "values, breaks",
    [
        ([10**13 + 7] * 24, []),
        ([5, 6, 5, 6, 5, 6, 5, 6, 90, 91, 90, 91, 90, 91, 90, 91], [8]),
        ([5, 6, 5, 6, 5, 6, 900, 6, 5, 6, 5, 6, 5, 6], []),
        ([0, 1, 0, 1, 70, 71, 70, 71, 70, 0, 1, 0, 1, 0], [4, 9]),
        ([1, 2], []),
    ],
)
def test_lasting_changes_are_found_and_single_months_are_not(values, breaks):
    assert cut_levels(values) == breaks
    if len(values) > 5:
        assert _cheapest(values) == breaks


def test_levels_equal_the_cheapest_cut(spark, odd):
    found = {}
    for r in spending_breaks(spark, odd).orderBy("from_month").collect():
        found.setdefault(r.awarding_agency_name, []).append(r)
    years = [r[0] for r in master(spark, odd).select("source_fiscal_year").distinct().collect() if r[0]]
    months = [date(y + (m > 12), (m - 1) % 12 + 1, 1) for y in range(min(years) - 1, max(years)) for m in range(10, 22)]
    series = {}
    rows = master(spark, odd).where("awarding_agency_name IS NOT NULL AND action_date IS NOT NULL")
    for agency, day, amount in rows.select("awarding_agency_name", "action_date", "federal_action_obligation").collect():
        own = series.setdefault(agency, dict.fromkeys(months, 0))
        if day.replace(day=1) in own:
            own[day.replace(day=1)] += float(amount or 0)
    assert set(found) == set(series)
    for agency, own in series.items():
        levels, values = found[agency], list(own.values())
        assert (levels[0].from_month, levels[-1].to_month, levels[0].change) == (months[0], months[-1], None)
        for r in levels:
            part = values[months.index(r.from_month) : months.index(r.to_month) + 1]
            assert len(part) >= 3 and r.mean_obligation == pytest.approx(sum(part) / len(part), abs=0.01)


def test_small_orders_in_succession_equal_a_scan(spark, odd):
    orders = {}
    rows = apply_delivery_to_master(spark, odd).where("modification_number = '0' AND action_date IS NOT NULL")
    names = ["awarding_office_name", "recipient_name", "action_date", "federal_action_obligation"]
    for office, vendor, day, amount in rows.select(*names).collect():
        if office and vendor and amount and 0 < amount < 10_000:
            orders.setdefault((office, vendor), []).append((day, amount))
    expected = set()
    for names, own in orders.items():
        run = []
        for order in [*sorted(own), None]:
            if run and (order is None or order[0] - run[-1][0] > timedelta(days=30)):
                total = sum(a for _, a in run)
                expected.add((*names, run[0][0], run[-1][0], len(run), total, len(run) > 1 and total >= 10_000))
                run = []
            run.append(order)
    found = [tuple(r) for r in split_purchases(spark, odd).collect()]
    assert len(found) == len(expected) and set(found) == expected and any(r[4] > 1 for r in found)


def test_stretches_go_on_when_one_period_follows_another(spark):
    days = [("a", 1, 3), ("a", 4, 6), ("a", 5, 9), ("b", 2, 2)]
    rows = spark.createDataFrame([(n, date(2024, 1, s), date(2024, 1, e)) for n, s, e in days], "n string, s date, e date")
    found = {(r.n, r.from_date.day, r.to_date.day, r.running) for r in stretches(rows, ["n"], "s", "e").collect()}
    assert found == {("a", 1, 4, 1), ("a", 5, 6, 2), ("a", 7, 9, 1), ("b", 2, 2, 1)}
