"""Mixing sources to target weights: a token budget flows down a tree, then each leaf is sampled.

The tree's levels are columns such as domain, language and source. A branch that has too little text
for its share takes what it has, and its siblings share the rest before any other branch does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose tokens are summed in order by one task at a leaf's cut.
ROWS_AT_CUT = 2000


def share_budget(
    available: Mapping[tuple, float], budget: float, weights: Mapping[tuple, float], depth: int = 0
) -> dict[tuple, float]:
    """Tokens for each leaf: ``budget`` split by weight at every level of the tree, up to what is available.

    Keys are paths from the root; ``weights`` may name any branch, and one that it leaves out has
    weight 1. What a branch cannot use goes to its siblings by weight; only when all of them are
    full does it return to the level above. A budget above everything available uses all.
    """
    branches: dict[tuple, dict[tuple, float]] = {}
    for path, tokens in available.items():
        branches.setdefault(path[: depth + 1], {})[path] = tokens
    limit = {b: sum(leaves.values()) for b, leaves in branches.items()}
    given: dict[tuple, float] = {}
    open_ = {b: weights.get(b, 1.0) for b in branches if weights.get(b, 1.0) > 0}
    while open_:
        rest = (budget - sum(given.values())) / sum(open_.values())
        full = [b for b, w in open_.items() if limit[b] <= rest * w]
        if not full:
            given |= {b: rest * w for b, w in open_.items()}
            break
        for b in full:
            given[b] = limit[b]
            del open_[b]
    out: dict[tuple, float] = {}
    for b, tokens in given.items():
        leaves = branches[b]
        out |= {b: tokens} if b in leaves else share_budget(leaves, tokens, weights, depth + 1)
    return out


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple, float],
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` drawn so that the branches of the ``levels`` tree hold tokens in proportion to ``weights``.

    The budget is ``share`` times the words of all documents; a leaf is repeated at most
    ``max_epochs`` times. Returns the rows of ``docs`` with n_tokens and epoch (from 1; columns of
    these names are replaced), a row for each time a document is used. Whole epochs use every document of the leaf; the last one uses the
    longest run of documents, in an order drawn anew from ``seed``, that fits the tokens left. Null
    counts as a branch of its own; a null or blank text has no tokens and comes with every epoch.

    Only the cut between used and unused documents is computed from a summary, so texts stay where
    they are read, whatever a leaf's size. The tree's leaves are few enough for the driver.
    """
    leaf = F.to_json(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in levels]))
    tokens = F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(id).alias("id"), leaf.alias("leaf"), tokens.alias("n_tokens"), *levels).checkpoint()
    leaves = sized.groupBy("leaf", *levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")).collect()
    path = {r["leaf"]: tuple(r[c] for c in levels) for r in leaves}
    have = {path[r["leaf"]]: r["tokens"] for r in leaves}
    budget = share_budget({p: n * max_epochs for p, n in have.items()}, share * sum(have.values()), weights)
    plan = []
    for key, p in path.items():
        whole, rest = divmod(int(budget.get(p, 0)), have[p]) if have[p] else (1, 0)
        plan.append((key, whole, rest))
    if not plan:
        return docs.limit(0).withColumns({"n_tokens": F.lit(0).cast("long"), "epoch": F.lit(1)})
    plan = docs.sparkSession.createDataFrame(plan, "leaf string, whole int, rest long")

    def place(id: Column, whole: Column) -> Column:
        return F.xxhash64(id, F.lit(seed), whole)

    parts = max(1, sum(r["n"] for r in leaves) // ROWS_AT_CUT)
    placed = sized.join(F.broadcast(plan), "leaf").where("rest > 0").withColumn("place", place(F.col("id"), F.col("whole")))
    placed = placed.withColumn("part", F.floor((F.col("place") / 2.0**64 + 0.5) * parts))
    by_part = Window.partitionBy("leaf").orderBy("part")
    sums = placed.groupBy("leaf", "rest", "part").agg(F.sum("n_tokens").alias("own"))
    sums = sums.withColumn("before", F.sum("own").over(by_part) - F.col("own"))
    cuts = sums.where("before <= rest and before + own > rest").select("leaf", "part", "before")
    inside = placed.join(cuts, ["leaf", "part"])
    upto = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf", "part").orderBy("place"))
    last = inside.withColumn("upto", upto).groupBy("leaf", "part").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("place")
    )
    cut = last.select("leaf", "part", F.col("place").alias("last")).collect()
    cut = docs.sparkSession.createDataFrame(
        [(r["leaf"], r["part"], r["last"]) for r in cut], "leaf string, cut_part long, last long"
    )
    plan = plan.join(cut, "leaf", "left").select(F.col("leaf").alias("__leaf"), F.struct("*").alias("__plan"))

    drawn = docs.withColumns({"__leaf": leaf, "__tokens": tokens}).join(F.broadcast(plan), "__leaf")
    drawn = drawn.withColumn("__place", place(F.col(id), F.col("__plan.whole")))
    part = F.floor((F.col("__place") / 2.0**64 + 0.5) * parts)
    at_cut = (part == F.col("__plan.cut_part")) & (F.col("__place") <= F.col("__plan.last"))
    used = ((part < F.col("__plan.cut_part")) | at_cut) & (F.col("__plan.rest") > 0)
    epochs = F.col("__plan.whole") + F.coalesce(used, F.lit(False)).cast("int")
    drawn = drawn.withColumn("__epochs", epochs).where("__epochs > 0")
    drawn = drawn.withColumn("__epoch", F.explode(F.sequence(F.lit(1), "__epochs")))
    own = [c for c in docs.columns if c not in ("n_tokens", "epoch")]
    return drawn.select(*own, F.col("__tokens").alias("n_tokens"), F.col("__epoch").alias("epoch"))
