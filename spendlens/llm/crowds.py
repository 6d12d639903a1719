"""Links within crowds: large sets of documents that are all nearly similar enough to be linked.

Most pairs of a crowd look alike and yet stay below the threshold, so neither sketches nor samples
settle them. They are compared in blocks, without a row for every pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components

#: Shingles of a block; a task holds two blocks.
BLOCK = 500_000


class _Index:
    """Shingles of some documents, sorted, to count what another document has in common with each."""

    def __init__(self, docs: pd.DataFrame):
        self.ids, self.components = docs["id"].to_numpy(), docs["component"].to_numpy()
        self.sizes = docs["shingles"].map(len).to_numpy(dtype=np.int64)
        hashes = np.concatenate([*docs["shingles"], np.zeros(0, dtype=np.int64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], np.repeat(np.arange(len(docs)), self.sizes)[order]

    def linked(self, doc, percent: int) -> list[tuple]:
        """A link from ``doc`` to one document of every other component that holds a similar one."""
        first = np.searchsorted(self.hashes, doc.shingles, side="left")
        n = np.searchsorted(self.hashes, doc.shingles, side="right") - first
        spots = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(self.owner[spots], minlength=len(self.ids))
        similar = common * 100 >= (self.sizes + len(doc.shingles) - common) * percent
        at = np.flatnonzero(similar & (self.components != doc.component))
        return [(doc.id, self.ids[at[i]]) for i in np.unique(self.components[at], return_index=True)[1]]


def crowd_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of ``members`` (id, n_shingles, component, band).

    Bands that share documents form a crowd. Its documents are dealt out in blocks by their ids, and
    each two blocks meet in a task. The largest component of a crowd is not compared with itself.
    Per document and block, one link to each other component is enough and returned.
    """
    least = members.groupBy("band").agg(F.min("id").alias("b"))
    ends = members.join(least, "band").groupBy("id").agg(F.collect_set("b").alias("ends"))
    links = ends.select(F.explode(F.array_append("ends", F.col("id"))).alias("a"), F.array_min("ends").alias("b"))
    crowds = connected_components(links)
    crowds = crowds.withColumnRenamed("component", "crowd")
    docs = members.select("id", "n_shingles", "component").distinct().join(crowds, "id")
    parts = docs.groupBy("crowd", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    sizes = parts.groupBy("crowd").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.ceil(F.sum("shingles") / BLOCK).alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), "blocks")
    dealt = docs.join(sizes, "crowd").select(
        "crowd", "id", "component", (F.col("component") == F.col("main")).alias("main"), own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).join(sets, "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        held = rows[rows["own"] == rows["x"]]
        everyone, others = _Index(held), _Index(held[~held["main"]])
        found = []
        for doc in rows[rows["own"] == rows["y"]].itertuples(index=False):
            found += (others if doc.main else everyone).linked(doc, percent)
        return pd.DataFrame(found, columns=["a", "b"])

    kind = members.schema["id"].dataType.simpleString()
    return dealt.groupBy("crowd", "x", "y").applyInPandas(compare, f"a {kind}, b {kind}")
