"""Grouped spending reports, each checked against sums taken in plain Python from the master's rows."""

from collections import defaultdict
from decimal import Decimal

import pytest

from spendlens.jobs import quality, spending
from spendlens.plans.master import master
from spendlens.schema import AGENCY, AMOUNT, AWARD_KEY, KEY, PLACE_STATE_CODE, PLACE_STATE_NAME, RECIPIENT, SET_ASIDE, SOURCE_FILE, SOURCE_YEAR, SUB_AGENCY

FUNDER = "funding_agency_name"
#: Job, the columns it groups by, those of them that must be filled, and its column of row counts.
GROUPED = [
    (spending.obligations_by_award, [AWARD_KEY], [], "transaction_rows"),
    (spending.obligations_by_sub_agency_year, [AGENCY, SUB_AGENCY, SOURCE_YEAR], [], "row_count"),
    (spending.competition_mix, [AGENCY, SOURCE_YEAR, "extent_competed"], [AGENCY], "row_count"),
    (spending.set_aside_mix, [AGENCY, SOURCE_YEAR, SET_ASIDE], [AGENCY], "row_count"),
    (spending.state_obligations, [PLACE_STATE_CODE, SOURCE_YEAR], [], "row_count"),
    (spending.recipient_state_flows, [SOURCE_YEAR, "recipient_state_name", PLACE_STATE_NAME], [], "row_count"),
]


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [r.asDict() for r in master(spark, odd).collect()]


def _sums(rows, keys, filled=()):
    sums = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        if all(r[f] is not None for f in filled):
            total = sums[tuple(r[k] for k in keys)]
            total[0] += r[AMOUNT] or 0
            total[1] += 1
    return {key: tuple(total) for key, total in sums.items()}


@pytest.mark.parametrize("job, keys, filled, count", GROUPED, ids=[case[0].__name__ for case in GROUPED])
def test_grouped_sums(spark, odd, rows, job, keys, filled, count):
    found = job(spark, odd).collect()
    sums = {tuple(r[k] for k in keys): (r["total_obligation"], r[count]) for r in found}
    assert len(found) == len(sums) and sums == _sums(rows, keys, filled)


def test_top_recipients(spark, odd, rows):
    ranked = sorted(_sums(rows, [RECIPIENT], [RECIPIENT]).items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    found = spending.top_recipients(spark, odd).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(i, name, total, n) for i, ((name,), (total, n)) in enumerate(ranked, 1)]


def test_recipient_concentration(spark, odd, rows):
    grand = _sums(rows, [SOURCE_YEAR])
    totals = _sums(rows, [SOURCE_YEAR, RECIPIENT], [RECIPIENT])
    found = {(r[SOURCE_YEAR], r["n"]): r["cr_pct"] for r in spending.recipient_concentration(spark, odd).collect()}
    assert len(found) == 3 * len(grand)
    for (year, n), share in found.items():
        largest = sorted((t for (y, _), (t, _) in totals.items() if y == year), reverse=True)[:n]
        assert share == pytest.approx(float(100 * sum(largest) / grand[(year,)][0]))


def test_funding_flows(spark, odd, rows):
    other = [r for r in rows if None not in (r[FUNDER], r[AGENCY]) and r[FUNDER] != r[AGENCY]]
    found = spending.funding_flows(spark, odd).collect()
    sums = {(r[FUNDER], r[AGENCY], r[SOURCE_YEAR]): (r["total_obligation"], r["row_count"]) for r in found}
    assert sums == _sums(other, [FUNDER, AGENCY, SOURCE_YEAR])


def test_repeated_keys(spark, odd, rows):
    held = defaultdict(list)
    for r in rows:
        if r[KEY] is not None:
            held[r[KEY]].append(r)
    expected = {
        (key, len(own), *(len({r[c] for r in own}) for c in (SOURCE_FILE, SOURCE_YEAR, AMOUNT)), min(r["record_id"] for r in own))
        for key, own in held.items()
        if len(own) > 1
    }
    assert {tuple(r) for r in quality.cross_file_duplicate_keys(spark, odd).collect()} == expected != set()
