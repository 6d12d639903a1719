"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them.

A sketch holds, per register, the smallest exponentially distributed value that any shingle draws,
stored as a truncated logarithm. Sketches of parts merge by taking the larger registers, and two
documents agree in a register with a probability close to the Jaccard similarity of their sets.
Documents that agree in a whole band of registers become candidates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .crowds import crowd_links
from .hashing import GOLDEN, U64, mix, shingle_set, slices

#: Registers of a band; more make chance candidates rarer, but need more bands.
ROWS = 5
#: Chance that two documents at the threshold share no band.
MISS = 1e-7
#: Base of the register's logarithm and the rate of the values it is taken of.
BASE, RATE = 1.001, 20.0
#: Standard errors by which an estimate may lie below the threshold of a pair that is still confirmed.
SLACK = 6
#: Bits that mark the documents with a candidate partner (1 MB).
MARKS = 1 << 23
#: Members of a band up to which all of its pairs are listed.
CROWD = 20
#: Words hashed at a time.
CHUNK = 300_000


def bands_for(percent: int) -> int:
    """Bands needed so that a pair of this similarity is missed with a probability of at most MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def sketch(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """SetSketch registers of non-empty sets of 64-bit hashes, one row of 16-bit numbers per set.

    An element draws its values in ascending order, each for a random register, and stops at a limit
    by which the set has most likely filled all registers. Sets with an empty register get a higher
    limit, so the result depends on the set alone.
    """
    least = np.full((len(sets), registers), np.inf)
    sizes = np.array([len(s) for s in sets])
    limits = (math.log(registers) + 3) / sizes
    todo = np.arange(len(sets))
    while len(todo):
        own = np.repeat(todo, sizes[todo])
        state = np.concatenate([sets[i] for i in todo])
        value = np.zeros(len(own))
        while len(own):
            state = state + GOLDEN
            drawn = mix(state)
            value = value - np.log(((drawn >> U64(11)).astype(float) + 1) * 2.0**-53) / registers
            below = value <= limits[own]
            own, state, value, drawn = own[below], state[below], value[below], drawn[below]
            slot = (mix(drawn) % U64(registers)).astype(np.int64)
            np.minimum.at(least.reshape(-1), own * registers + slot, value)
        todo = todo[np.isinf(least[todo]).any(axis=1)]
        limits[todo] *= 4
    levels = np.floor(1 - np.log(least / RATE) / math.log(BASE))
    return np.clip(levels, 0, 65535).astype(np.uint16)


def likely_similarity(n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from their sizes and registers together.

    The numbers of larger, smaller and equal registers follow a distribution that the sizes and the
    similarity fix; its likelihood has one maximum, found here by narrowing down the range.
    """
    u = n_a / (n_a + n_b)
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less

    def chance(x):
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-12)

    def likelihood(j):
        p, q = chance(u - (1 - u) * j), chance((1 - u) - u * j)
        return more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / (1 - u), (1 - u) / u)
    for _ in range(30):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(left) < likelihood(right)
        low, high = np.where(up, left, low), np.where(up, high, right)
    return (low + high) / 2


def sketches(docs: DataFrame, id: str, text: str, words: int, bands: int) -> DataFrame:
    """Per document: n_shingles, a digest of its shingle set, its registers and the hash of each band.

    A document without words has no shingles, registers or bands, and a digest of its own.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices([len(t or "") // 6 + 1 for t in batch["text"]], CHUNK):
                sets = [shingle_set(t, words) for t in batch["text"][part]]
                full = [i for i, s in enumerate(sets) if len(s)]
                rows = pd.DataFrame({"id": batch["id"][part].to_numpy(), "n_shingles": [len(s) for s in sets]})
                rows["digest"] = [
                    hashlib.blake2b(s.tobytes() if len(s) else f"empty {i}".encode(), digest_size=16).digest()
                    for i, s in zip(rows["id"], sets)
                ]
                rows["registers"], rows["bands"] = None, None
                if full:
                    registers = sketch([sets[i] for i in full], bands * ROWS)
                    keys = np.tile(np.arange(bands, dtype=U64), (len(full), 1))
                    for i in range(ROWS):
                        keys = mix(keys * GOLDEN + registers[:, i::ROWS])
                    rows.loc[full, "registers"] = pd.Series([r.tobytes() for r in registers], index=full, dtype=object)
                    rows.loc[full, "bands"] = pd.Series(list(keys.view(np.int64)), index=full, dtype=object)
                yield rows

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id].dataType.simpleString()
    return source.mapInPandas(
        of, f"id {kind}, n_shingles long, digest binary, registers binary, bands array<long>"
    )


def _estimate(n_a: str, n_b: str, a: str, b: str) -> Column:
    @F.pandas_udf("double")
    def of(n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype="float64")
        x, y = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series(likely_similarity(n_a.to_numpy(float), n_b.to_numpy(float), x, y))

    return of(n_a, n_b, a, b)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Full shingle sets (id, shingles) of documents (id, text)."""

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in texts], dtype=object)

    return docs.select("id", of("text").alias("shingles"))


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id may be in ``wanted``, so that few other texts are shuffled to find out.

    A bitmap of hashed ids decides. It has MARKS bits at any corpus size; when most of them are set, it
    lets most rows pass.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.floor(spot / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (spot % 64).cast("int"))
    marks = wanted.groupBy(word).agg(F.bit_or(bit).alias("marks"))
    return docs.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0).drop("word", "marks")


def _confirmed(pairs: DataFrame, profiles: DataFrame, sets: DataFrame, percent: int, registers: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity; estimates far below it spare the comparison."""
    slack = SLACK * math.sqrt(percent / 100 * (1 - percent / 100) / registers)
    for end in "ab":
        own = profiles.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("registers").alias(f"r_{end}"))
        pairs = pairs.join(own, end)
    sized = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    likely = sized.where(_estimate("n_a", "n_b", "r_a", "r_b") >= percent / 100 - slack).drop("r_a", "r_b")
    for end in "ab":
        likely = likely.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"s_{end}")), end)
    common = F.size(F.array_intersect("s_a", "s_b"))
    compared = likely.select("a", "b", common.alias("common"), (F.col("n_a") + F.col("n_b")).alias("both"))
    return compared.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components (id, component) after new links (a, b), which tie whole components together."""
    for end in "ab":
        own = groups.select(F.col("id").alias(end), "component")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    tied = connected_components(links)
    moved = groups.join(tied.toDF("component", "new"), "component", "left")
    moved = moved.select("id", F.coalesce("new", "component").alias("component"))
    return moved.union(tied.join(groups, "id", "left_anti"))


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by similar sets of ``words``-word shingles.

    Two documents are linked if their sets share at least ``percent`` percent of their union. Returns
    per row of ``docs``: the id, n_shingles, component_id (the smallest id reachable over links) and
    kept (true for that document). A text with fewer words counts as one shingle; null and blank
    texts are linked with nothing. Other columns of ``docs`` are not read.

    Equal sets collapse into one representative first. Representatives that share a band are then
    compared with one pivot of the band instead of with each other; links found so far show which
    bands still hold documents of several groups. Rounds with new pivots go on while they settle many
    pairs. What is then left between groups is compared in full: pair by pair in small bands, block by
    block in crowded ones, so no linked pair that shares a band is passed over.
    """
    bands = bands_for(percent)
    profiles = sketches(docs, id, text, words, bands).checkpoint()
    first = profiles.groupBy("digest").agg(F.min("id").alias("id"))
    single = profiles.join(first.withColumnRenamed("digest", "of"), "id").where("of = digest").dropDuplicates(["id"])
    keys = single.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    members = keys.join(shared.select("band"), "band").checkpoint()
    grouped = members.select("id").distinct()
    texts = _marked(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), grouped)
    # Not a semi join: the optimizer would move that below the bitmap and shuffle all texts.
    texts = texts.join(grouped, "id")
    sets = _sets(texts, words).dropDuplicates(["id"]).checkpoint()
    profiles_of = single.select("id", "n_shingles", "registers").join(grouped, "id", "left_semi").checkpoint()

    similar = F.least("n_shingles", "n") * 100 >= F.greatest("n_shingles", "n") * percent
    groups = members.select("id", F.col("id").alias("component")).limit(0)
    n_members = members.count()
    done, round_, before = n_members == 0, 0, math.inf
    while not done:
        tagged = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = tagged.groupBy("band", "component").agg(F.count("*").alias("n"))
        open_ = parts.groupBy("band").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("within"))
        open_ = open_.where("all * all > within").checkpoint()
        left = open_.agg(F.coalesce(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2), F.lit(0.0))).first()[0]
        tagged = tagged.join(open_.select("band", "all"), "band")
        done = left <= n_members or left > before / 2
        partner = [F.col("id").alias("b"), F.col("component").alias("other"), F.col("n_shingles").alias("n")]
        if done:
            few = tagged.where(F.col("all") <= CROWD)
            pairs = few.withColumnRenamed("id", "a").join(few.select("band", *partner), "band").where("component < other")
            pairs = pairs.where(similar)
            crowded = crowd_links(tagged.where(F.col("all") > CROWD), sets, percent)
        else:
            order = F.xxhash64("id", "band", F.lit(round_)).alias("order")
            pivots = tagged.groupBy("band").agg(F.min(F.struct(order, *partner)).alias("pivot")).select("band", "pivot.*")
            pairs = tagged.withColumnRenamed("id", "a").join(pivots, "band").where("component != other")
            pairs = pairs.where(similar).groupBy("a").agg(F.min_by("b", "order").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = _confirmed(pairs, profiles_of, sets, percent, bands * ROWS)
        groups = _merged(groups, links.union(crowded) if done else links).checkpoint()
        round_, before = round_ + 1, left

    named = first.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return profiles.join(named, "digest").select(
        F.col("id").alias(id), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
