"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in a few of them are linked.

Each fingerprint is cut into segments of two bits, and the counts of set bits per segment make it a
point in a grid. The Manhattan distance of two points is never more than the number of bits in which
the fingerprints differ. Points within RADIUS of each other thus differ in at most RADIUS of BLOCKS
blocks of segments, so they share a cell made of the blocks that are left. Fingerprints that share a
cell are compared, first by that lower bound, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .hashing import U64

#: Bits in which linked fingerprints differ at most; it is even, so that they have a point halfway.
RADIUS = 4
#: Blocks of eight bits; every choice of four of them makes a cell.
BLOCKS = 2 * RADIUS
#: Lower bit of each segment.
LOW = 0x5555555555555555
#: Fingerprints of a cell up to which each is compared with each.
CROWD = 2000
#: Shingles whose bits are counted at a time.
CHUNK = 100_000
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of all runs of ``words`` words: a bit is set if it is in over half of the runs' hashes.

    Words end at ASCII white space and A-Z count as a-z; a shorter text is one run, one without words is 0.
    """
    own = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not own:
        return 0
    joined, size = b" ".join(own), min(words, len(own))
    ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(own) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8", len(own) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _counts(prints):
    """Per segment the number of set bits, written as that many ones, for numbers and numpy arrays.

    The Manhattan distance of two such points is the number of bits in which they differ.
    """
    return ((prints | prints >> 1) & LOW) | ((prints & prints >> 1) & LOW) << 1


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(prints: DataFrame) -> DataFrame:
    """(cell, print) for every cell that holds a fingerprint."""
    x, low = F.col("print"), F.lit(LOW)
    next_ = F.shiftrightunsigned(x, 1)
    counts = x.bitwiseOR(next_).bitwiseAND(low).bitwiseOR(F.shiftleft(x.bitwiseAND(next_).bitwiseAND(low), 1))
    masks = [_signed(sum(0xFF << 8 * b for b in kept)) for kept in combinations(range(BLOCKS), BLOCKS - RADIUS)]
    cells = [F.xxhash64(F.col("counts").bitwiseAND(F.lit(m)), F.lit(i)) for i, m in enumerate(masks)]
    return prints.withColumn("counts", counts).select(F.explode(F.array(*cells)).alias("cell"), "print")


def _tie(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the least row that either is tied to."""
    while True:
        x, y = least[a], least[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(least, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (least[least] != least).any():
            least[:] = least[least]


def _links(cells: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
    """One link (a, b) for each fingerprint that is tied to others of its cell; cells are sorted and whole."""
    own, counts = prints.view(U64), _counts(prints.view(U64))
    after = np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    least, at, step = np.arange(len(cells)), np.arange(len(cells)), 1
    while len(at := at[after[at] >= step]):
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= RADIUS]
        near = near[np.bitwise_count(own[near] ^ own[near + step]) <= RADIUS]
        _tie(least, near, near + step)
        step += 1
    tied = np.flatnonzero(least != np.arange(len(cells)))
    return pd.DataFrame({"a": prints[tied], "b": prints[least[tied]]})


def _compared(crowd: int):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within cells, which come sorted; members of a cell with over ``crowd`` link to themselves."""
        held, crowded = np.zeros((0, 2), np.int64), None
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.concatenate([held, batch[["cell", "print"]].to_numpy()])
            if not len(rows):
                continue
            cells, prints = np.ascontiguousarray(rows[:, 0]), np.ascontiguousarray(rows[:, 1])
            size = np.searchsorted(cells, cells, side="right") - np.searchsorted(cells, cells)
            many = size > crowd if crowded is None else (size > crowd) | (cells == crowded)
            whole = (cells != cells[-1]) | (batch is None)
            yield pd.DataFrame({"a": prints[many], "b": prints[many]})
            yield _links(cells[whole & ~many], prints[whole & ~many])
            held, crowded = rows[~whole & ~many], cells[-1] if many[-1] else None

    return of


def _halfway(crowd: DataFrame) -> DataFrame:
    """Links (a, b) between fingerprints (a) that have a point within half the radius of both.

    No point has more than 2,081 fingerprints that close, so the work grows with the crowd, not with its
    square.
    """
    # All numbers with one or two bits set; with i = j it is one.
    flips = "flatten(transform(sequence(0, 63), i -> transform(sequence(0, i), j -> shiftleft(1L, i) | shiftleft(1L, j))))"
    points = crowd.select("a", F.explode(F.expr(f"transform(array_append({flips}, 0L), m -> a ^ m)")).alias("point"))
    around = points.groupBy("point").agg(F.collect_list("a").alias("near")).where("size(near) > 1")
    return around.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b").distinct()


def simhash_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, crowd: int = CROWD
) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most RADIUS bits, over any number of steps.

    Returns per row of ``docs``: the id, ``print`` (a signed 64-bit number) and component_id, the smallest
    id of the group. Null and blank texts have fingerprint 0 and are linked like all others. Equal
    fingerprints are compared once; other columns are not read. Cells with over ``crowd`` fingerprints
    are not compared pair by pair: their members are linked through the points halfway between them.
    """
    prints = docs.select(F.col(id).alias("id"), fingerprint_column(F.col(text), words).alias("print")).checkpoint()
    first = prints.groupBy("print").agg(F.min("id").alias("least"))
    cells = _cells(first.select("print")).repartition("cell").sortWithinPartitions("cell")
    found = cells.mapInPandas(_compared(crowd), "a long, b long").distinct().checkpoint()
    links = found.where("a != b").union(_halfway(found.where("a = b").select("a")))
    groups = first.join(connected_components(links).withColumnRenamed("id", "print"), "print", "left")
    groups = groups.withColumn("component", F.coalesce("component", "print"))
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(named, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id), "print", "component_id")
