"""Every named query in the library runs on the smallest tables with its declared columns."""

import pytest

from expected_columns import AT_LEAST, EXPECTED_COLUMNS
from spendlens.jobs import cleaning, deliveries, kpis, quality, sources, spending, tables

MODULES = [cleaning, deliveries, kpis, quality, sources, spending, tables]
LIBRARY = {n: getattr(m, n) for n in EXPECTED_COLUMNS for m in MODULES if hasattr(m, n)}


@pytest.mark.parametrize("name", sorted(LIBRARY))
def test_schema(spark, sf001, name):
    df = LIBRARY[name](spark, sf001)
    got = df.dtypes
    expected = EXPECTED_COLUMNS[name]
    if name in AT_LEAST:
        assert set(expected) <= set(got)
    else:
        assert got == expected
    df.limit(5).collect()
