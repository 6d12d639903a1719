"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links for each task, so that a small graph takes few.
LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (columns a, b); a component is named by its smallest id.

    Large-star and small-star steps alternate: each id's neighbours are tied to the smallest of them,
    which shrinks the graph to stars in a number of steps that grows with the logarithm of its size.
    Each step's links are checkpointed, so a lost executor costs one step. Links from an id to
    itself or given twice change nothing; without links the result is empty.
    """
    links = _downward(links).distinct().checkpoint()
    count = F.struct(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))"))
    before, now = None, links.agg(count).first()[0]
    tasks = 1 + now.n // LINKS_PER_TASK
    links = links.coalesce(tasks)
    while now != before:
        wide = _distinct(_large_star(links), tasks)
        links = _distinct(_small_star(wide), tasks).checkpoint()
        before, now = now, links.agg(count).first()[0]
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.union(ends.select("component", "component").distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _distinct(links: DataFrame, tasks: int) -> DataFrame:
    return _downward(links).coalesce(tasks).distinct().coalesce(tasks)


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of an id to the smallest id around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie an id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("b", "least").toDF("a", "b").union(least)
