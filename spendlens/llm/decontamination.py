"""Benchmark decontamination: SimHash fingerprints of item-sized windows, confirmed on their shingles.

Windows are fingerprinted where a document holds enough of the runs of words of some benchmark item.
Each shared run puts the item's start at some word; the most similar window starts at one of these or
between two of them, as words may have been put in or left out. Fingerprints are cut into one block more than
the bits that may differ, so two of them within that distance agree in at least one whole block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of 64 in which the fingerprints of an item and a window may differ; similar ones differ in about six.
RADIUS = 15
#: Most documents with a shared run whose ids are broadcast: some 50 bytes each.
BROADCAST_IDS = 500_000


def words_of(text: Column) -> Column:
    """Lower-case words of a text, letters and digits only; none for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def _runs(words: str, size: str) -> Column:
    """Hash of every run of ``size`` words of an array."""
    count = f"size({words}) - {size} + 1"
    return F.expr(f"if({count} > 0, transform(sequence(1, {count}), i -> xxhash64(slice({words}, i, {size}))), array())")


def _placed_runs(texts: DataFrame, size: int) -> DataFrame:
    """Rows (id, at, run) of all runs of ``size`` words, hashed as :func:`_runs` does.

    The places are exploded and each run is hashed in its own row, so no array of a text's runs is built.
    """
    places = F.expr(f"if(size(words) >= {size}, sequence(0, size(words) - {size}), array())")
    run = F.xxhash64(*[F.expr(f"get(words, at + {i})") for i in range(size)])
    return texts.select("id", "words", F.explode(places).alias("at")).select("id", "at", run.alias("run"))


def _counted(runs: str) -> str:
    """SQL that marks the n-th copy of a run as such, so that sets of runs compare their counts too."""
    return f"transform({runs}, (r, i) -> xxhash64(r, size(filter(slice({runs}, 1, i + 1), q -> q = r))))"


def simhash(words: str) -> Column:
    """64-bit fingerprint of an array of words: each bit goes by the majority of the words' hashes."""
    bit = "if(2 * aggregate(hashes, 0, (n, h) -> n + cast(shiftright(h, b) & 1 as int)) > size(hashes), shiftleft(1L, b), 0L)"
    whole = f"aggregate(transform(sequence(0, 63), b -> {bit}), 0L, (x, y) -> x | y)"
    return F.expr(f"transform(array(transform({words}, w -> xxhash64(w))), hashes -> {whole})[0]")


def _block_bits(bits: Column) -> list[Column]:
    """The values of the RADIUS + 1 blocks that 64 bits are cut into."""
    ends = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return [F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(ends, ends[1:])]


def _blocks(simhash: str) -> Column:
    """The fingerprint's blocks, each with its place."""
    blocks = _block_bits(F.col(simhash))
    return F.explode(F.array(*[F.struct(F.lit(i).alias("at"), b.alias("bits")) for i, b in enumerate(blocks)]))


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Benchmark items that documents hold: id, item, similarity (0 to 1), first_word and n_words.

    An item counts as held if some window of its length shares at least ``percent`` percent of the
    ``words``-word shingles, each weighted by how often it occurs; the most similar window is returned,
    the earliest on a tie. An item shorter than ``words`` words is one shingle; null and blank items or
    texts match nothing. Items and documents given twice count once.

    The benchmark is the stated query set and small beside the documents, which are only read and
    filtered where they lie. Only texts that may hold an item are shuffled, unless there are more than
    ``BROADCAST_IDS`` of them.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(item_text)).alias("words")).distinct()
    items = items.where("size(words) > 0").withColumn("size", F.least(F.size("words"), F.lit(words)))
    items = items.withColumn("runs", _runs("words", "size")).checkpoint()
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    plain = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts = plain.select("id", words_of(F.col("text")).alias("words"))

    spots = items.select(
        "size", F.size("words").alias("n_words"), F.xxhash64("words").alias("passage"), F.size("runs").alias("n_runs"),
        F.posexplode("runs").alias("offset", "run"),
    ).distinct()
    windows = None
    for size in sizes:
        runs = _placed_runs(texts, size)
        own = spots.where(F.col("size") == size).drop("size")
        found = runs.join(F.broadcast(own), "run").groupBy("id", "passage", "n_words", "n_runs")
        found = found.agg(F.array_sort(F.collect_set(F.col("at") - F.col("offset"))).alias("starts"), F.size(F.collect_set("at")).alias("shared"))
        found = found.where(F.col("shared") * 100 >= F.col("n_runs") * percent)
        # Starts further apart than this come from runs that no window holds together.
        last = "if(get(starts, i + 1) - s < 2 * n_words, get(starts, i + 1) - 1, s)"
        between = f"flatten(transform(starts, (s, i) -> sequence(s, {last})))"
        found = found.select("id", F.explode(F.expr(between)).alias("at"), "n_words")
        windows = found if windows is None else windows.union(found)
    if windows is None:
        windows = texts.select("id", F.lit(0).alias("at"), F.lit(0).alias("n_words")).limit(0)
    windows = windows.select("id", F.greatest("at", F.lit(0)).alias("at"), "n_words").distinct()

    windows = windows.groupBy("id").agg(F.collect_list(F.struct("at", "n_words")).alias("windows")).checkpoint()
    if windows.count() <= BROADCAST_IDS:
        plain = plain.join(F.broadcast(windows.select("id")), "id", "left_semi")
    held = plain.join(windows, "id").select("id", words_of(F.col("text")).alias("words"), "windows")
    cut = held.select("id", "words", F.explode("windows").alias("w"))
    cut = cut.select("id", F.col("w.at").alias("at"), F.slice("words", F.col("w.at") + 1, F.col("w.n_words")).alias("window"))
    cut = cut.withColumns({"simhash": simhash("window"), "n": F.size("window")})

    blocks = items.withColumn("item_simhash", simhash("words"))
    blocks = blocks.select("item", F.col("words").alias("item_words"), "size", "item_simhash", _blocks("item_simhash").alias("block"))
    near = cut.withColumn("block", _blocks("simhash")).join(F.broadcast(blocks), "block")
    # A pair meets once for each block that it shares. Only the first counts, so wide rows need no sorting to tell them apart.
    differ = F.col("simhash").bitwiseXOR(F.col("item_simhash"))
    first = F.array_position(F.array(*_block_bits(differ)), 0) - 1
    near = near.where((F.bit_count(differ) <= RADIUS) & (F.col("block.at") == first))

    runs = near.withColumns({"a": _runs("window", "size"), "b": _runs("item_words", "size")})
    both = runs.withColumn("common", F.expr(f"size(array_intersect({_counted('a')}, {_counted('b')}))"))
    both = both.withColumn("all", F.size("a") + F.size("b") - F.col("common"))
    rank = F.struct((F.col("common") / F.col("all")).alias("similarity"), (-F.col("at")).alias("at"), "n", "common", "all")
    best = both.groupBy("id", "item").agg(F.max(rank).alias("best"))
    # Tested on the best window only: a filter before would be joined with, and compare the runs of all pairs that share a block.
    best = best.where(F.col("best.common") * 100 >= F.col("best.all") * percent)
    return best.select(
        F.col("id").alias(id),
        F.col("item").alias(item),
        F.col("best.similarity").alias("similarity"),
        (-F.col("best.at")).alias("first_word"),
        F.col("best.n").alias("n_words"),
    )
