"""Recipient names that belong to one vendor, compared with a union-find over the raw rows."""

import unicodedata

import duckdb
import pytest

from spendlens.functions.text import NA_TOKENS
from spendlens.jobs.spending import recipient_entities
from spendlens.operators.entities import name_entities
from spendlens.plans.master import master


def _groups(pairs):
    """Smallest name of each name's entity, from (name, identifier) pairs."""
    group = {}

    def top(x):
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for name, id in pairs:
        plain = "".join(c for c in name.lower() if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd")
        for other in [("id", id)] * (id is not None) + [("plain", plain)] * bool(plain):
            group[top(("name", name))] = top(other)
        top(("name", name))
    entity = {}
    for name in sorted({n for n, _ in pairs}):
        entity.setdefault(top(("name", name)), name)
    return {n: entity[top(("name", n))] for n, _ in pairs}


def test_names_are_tied_over_many_steps(spark):
    # Firms and identifiers made up for the test.
    pairs = [("Acme, Inc.", "1"), ("ACME INC", "2"), ("Bolt", "2"), ("bolt!", None), ("Café", "x"), ("CAFÉ", None), ("Cafe", None)]
    pairs += [("--", None), ("...", None), ("..", "9"), ("Zed", "9"), ("Solo", None), ("Solo", None), ("²", "7"), ("7", "7")]
    pairs += [(f"chain {i}", f"c{i // 2}") for i in range(30)] + [(f"Chain-{i}", f"c{(i + 1) // 2}") for i in range(30)]
    rows = spark.createDataFrame([*pairs, (None, "1")], "name string, id string")
    found = name_entities(rows, "name", "id").collect()
    assert len(found) == len({n for n, _ in pairs}) and dict(map(tuple, found)) == _groups(pairs)
    assert name_entities(rows.limit(0), "name", "id").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_entities_equal_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    tables = " UNION ALL ".join(f"SELECT record_id, recipient_uei FROM '{data_dir}/{t}.parquet'" for t in ("txn_extract", "txn_extract_legacy"))
    ids = {r: id.strip() if id and id.strip() not in NA_TOKENS else None for r, id in duckdb.sql(tables).fetchall()}
    held = master(spark, data_dir).where("recipient_name IS NOT NULL").select("record_id", "recipient_name", "federal_action_obligation")
    rows = [(name, ids[r], amount or 0) for r, name, amount in held.collect()]
    groups = _groups([(name, id) for name, id, _ in rows])
    own, whole, names = {}, {}, {}
    for name, _, amount in rows:
        own[name] = own.get(name, 0) + amount
        whole[groups[name]] = whole.get(groups[name], 0) + amount
        names.setdefault(groups[name], set()).add(name)
    found = recipient_entities(spark, data_dir).collect()
    assert {tuple(r) for r in found} == {(n, g, len(names[g]), own[n], whole[g]) for n, g in groups.items()}
    assert len(found) == len(groups)
