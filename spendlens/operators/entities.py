"""Which names stand for one party: names tied by spelling or by identifiers they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def spelling(name: Column) -> Column:
    """A name's letters, marks and digits in lower case: equal for variants in case, spacing and punctuation.

    Null for a name without any of them, which is thus like no other.
    """
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", F.lit("")), F.lit(""))


def name_entities(rows: DataFrame, name: str, identifier: str) -> DataFrame:
    """(name, entity_name) of every distinct non-null name in ``rows``; an entity is called by its smallest name.

    Two names are one entity if their :func:`spelling` is equal or if they occur with the same non-null
    identifier, over any number of steps. Every name is tied to the smallest one that shares its
    spelling or identifier instead of to each of them, so a common identifier makes no pairs.
    """
    pairs = rows.where(F.col(name).isNotNull()).select(F.col(name).alias("a"), F.col(identifier).alias("id")).distinct()
    pairs = pairs.checkpoint()
    names = pairs.select("a").distinct()
    links = None
    for held in (pairs, names.withColumn("id", spelling(F.col("a")))):
        held = held.where("id IS NOT NULL")
        least = held.groupBy("id").agg(F.min("a").alias("b")).select("id", "b")
        own = held.join(least, "id").where("a != b").select("a", "b")
        links = own if links is None else links.union(own)
    found = connected_components(links)
    entity = F.coalesce("component", "a").alias("entity_name")
    return names.join(found.withColumnRenamed("id", "a"), "a", "left").select(F.col("a").alias(name), entity)
