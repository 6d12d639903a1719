"""Prefix trie of conversations: the openings that conversations share, and what sharing them saves.

Every conversation's turns are hashed into a chain, so that equal digests mean equal openings. A
count-min sketch of all digests screens them: it never counts too few, so an estimate of one proves
that nobody else has this opening, and the rest of the conversation becomes nodes where it lies.
Only the other digests are shuffled and grouped exactly.

Sums over subtrees need no walk through the trie. Each node belongs to its smallest conversation, and
a conversation owns the end of its path from some depth on; what lies below a node is therefore a
sum over the conversations that pass through it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of each of the sketch's two rows: eight for every turn, but no more than this (16 MB as bits).
CELLS = 1 << 27
#: Ids that end at the same node are joined in pieces by ranges of so many.
PIECE = 4096
NOTHING = hashlib.sha256(b"").hexdigest()


def _chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Openings of conversations, from turns that come in order; the last one waits for its successor."""
    id, held = None, None
    for batch in batches:
        rows = []
        for own, real, role, text in zip(batch["id"], batch["real"], batch["role"], batch["text"]):
            if own != id:
                if held:
                    rows.append((*held, True))
                id, depth, digest, size, held = own, 0, b"", 0, (own, 0, 0, 0, 0, 0)
            if real:
                rows.append((*held, False))
                digest = hashlib.blake2b(digest + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
                depth, before, size = depth + 1, size, size + len(text)
                held = (own, depth, *struct.unpack("<qq", digest), before, size)
        yield pd.DataFrame(rows, columns=PREFIX)
    if held:
        yield pd.DataFrame([(*held, True)], columns=PREFIX)


PREFIX = ["id", "depth", "x", "y", "before", "through", "last"]


def _prefixes(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Per conversation and depth: the opening's digest (x, y), its bytes without and with the last turn."""
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("id"),
        F.lit(True).alias("real"),
        F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).cast("binary").alias(n) for c, n in ((role, "role"), (text, "text"))],
    )
    if conversations is not None:
        ids = conversations.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("id"))
        rows = rows.unionByName(ids.withColumn("real", F.lit(False)), allowMissingColumns=True)
    ordered = rows.repartition("id").sortWithinPartitions("id", "real", "turn", "role", "text")
    schema = "id long, depth long, x long, y long, before long, through long, last boolean"
    return ordered.mapInPandas(_chained, schema)


def _repeated(prefixes: DataFrame) -> tuple[np.ndarray, int]:
    """Count-min sketch of all digests, as one bit per cell: set where two or more fell; and a row's cells."""
    turns = prefixes.where("depth > 0")
    cells = min(CELLS, 1 << max(10, (8 * turns.count()).bit_length()))
    spots = F.array(F.pmod("x", F.lit(cells)), F.pmod("y", F.lit(cells)) + cells)
    crowded = turns.select(F.explode(spots).alias("spot")).groupBy("spot").count().where("count > 1")
    bit = F.call_function("shiftleft", F.lit(1), (F.col("spot") % 8).cast("int"))
    words = crowded.groupBy(F.floor(F.col("spot") / 8).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    sketch = np.zeros(2 * cells // 8, np.uint8)
    sketch[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.uint8)
    return sketch, cells


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``tail``: 0 where others may share the opening, else the turns since one that they may."""
    sketch, cells = _repeated(prefixes)
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        id, start = None, 0
        for batch in batches:
            spots = batch["x"].to_numpy() % cells, batch["y"].to_numpy() % cells + cells
            twice = np.logical_and(*[shared.value[s >> 3] >> (s & 7) & 1 for s in spots])
            alone = batch["depth"].where(~twice & (batch["depth"] > 0))
            if len(batch) and batch["id"].iloc[0] == id and start:
                alone.iloc[0] = start
            starts = alone.groupby(batch["id"]).cummin().groupby(batch["id"]).ffill()
            batch["tail"] = (batch["depth"] - starts + 1).fillna(0).astype("int64")
            if len(batch):
                id, start = batch["id"].iloc[-1], 0 if np.isnan(starts.iloc[-1]) else int(starts.iloc[-1])
            yield batch

    # Each conversation lies in one partition, in order: a checkpoint keeps both.
    return prefixes.mapInPandas(of, f"{', '.join(f'{n} {t}' for n, t in prefixes.dtypes)}, tail long")


def _ends(wide: DataFrame) -> DataFrame:
    """Per opening (x, y): digest of the ids of the conversations that end there, ascending, joined by commas."""
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    pieces = wide.where("last").groupBy("x", "y", F.floor(F.col("id") / PIECE).alias("at")).agg(piece.alias("ids"))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            rows = []
            for x, y, ids in zip(batch["x"], batch["y"], batch["ids"]):
                if (x, y) == node:
                    digest.update(b",")
                else:
                    if node:
                        rows.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(rows, columns=["x", "y", "ends"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends"])

    ordered = pieces.repartition("x", "y").sortWithinPartitions("x", "y", "at")
    return ordered.mapInPandas(of, "x long, y long, ends string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct opening (role and text of the first ``depth`` turns) of the conversations.

    Columns: conv_id (the smallest conversation with this opening), depth, parent_conv_id (conv_id of the
    opening one turn shorter, null for the empty one), n_convs, n_children, n_leaves (openings below it,
    itself included, that nobody goes on from), saved_tokens (bytes of last turns that need not be stored
    again, over the whole subtree) and ends_sha256 (of the ids that end here, ascending, joined by commas).

    Turns go by number (null first), then role and text; a null role or text is empty, and repeated rows
    are repeated turns. Ids are whole numbers; turns without one are left out. ``conversations`` names
    conversations that may have no turns. Without any conversation the result is empty. Other columns
    are not read.
    """
    prefixes = _prefixes(turns, conversations, conversation, turn, role, text).checkpoint()
    screened = _screened(prefixes)
    shared = screened.where("tail = 0").drop("tail").checkpoint()
    tails = screened.where("tail > 0")

    nodes = shared.groupBy("x", "y").agg(
        F.min("id").alias("owner"), F.min("depth").alias("depth"), F.min_by("before", "id").alias("before"),
        F.bool_and("last").alias("leaf"),
    )
    owned = nodes.groupBy(F.col("owner").alias("id")).agg(
        F.min("depth").alias("from"), F.min_by("before", "depth").alias("unowned"), F.bool_or("leaf").alias("leaf")
    )
    ends = shared.groupBy("id").agg(
        F.max("depth").alias("end"), F.max("through").alias("through"), F.bool_or("last").alias("whole")
    )
    talks = ends.join(owned, "id", "left").select(
        "id",
        F.coalesce("from", F.col("end") + 1).alias("from"),
        F.coalesce("unowned", "through").alias("unowned"),
        (F.coalesce("leaf", F.lit(False)) | ~F.col("whole")).alias("leaf"),
    )
    wide = shared.join(talks, "id")
    below = F.greatest(F.col("unowned") - F.col("before"), F.lit(0))
    own_child = ~F.col("last") & (F.col("from") <= F.col("depth") + 1)
    grouped = wide.groupBy("x", "y").agg(
        F.min("id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.count_if(own_child).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(below).alias("saved_tokens"),
    )
    inner = grouped.join(_ends(wide), ["x", "y"], "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NOTHING)))

    parents = wide.where(F.col("depth") == F.col("from") - 1).select(F.col("id").alias("conv_id"), "from", "x", "y")
    parents = parents.join(nodes.select("x", "y", "owner"), ["x", "y"]).select("conv_id", "from", "owner")
    outer = tails.select(
        F.col("id").alias("conv_id"), "depth", "tail",
        F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"),
    )

    def result(rows: DataFrame, parent: Column) -> DataFrame:
        counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), *counts)

    heads = inner.drop("x", "y", "ends").unionByName(outer.where("tail = 1").drop("tail")).join(parents, "conv_id", "left")
    above = F.when(F.col("from") == F.col("depth"), F.col("owner")).otherwise(F.col("conv_id"))
    return result(heads, F.when(F.col("depth") > 0, above)).union(result(outer.where("tail > 1"), F.col("conv_id")))
