"""Rows next to each other in a global order, without sorting the table into one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(df: DataFrame, key: str, cyclic: bool = False) -> DataFrame:
    """``df`` cut into key ranges, one per partition, each with copies of the rows just outside it.

    Column ``edge`` is 0 for a partition's own rows, -1 for a copy of the row before its range and
    1 for the row after it; rows are sorted by (edge, key), so a task that reads its partition as a
    stream sees every own row between its true neighbours. With ``cyclic`` the very first row also
    follows the last. ``key`` must be unique and not null; rows with equal keys stay together.

    The range ends are keys that occur in the data, two per partition, so the assignment is a fixed
    function of the row and a recomputed task yields the same rows. An empty table stays empty.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = (
        df.select(F.col(key).alias("k"))
        .repartitionByRange(n, "k")
        .groupBy(F.spark_partition_id().alias("p"))
        .agg(F.min("k").alias("first"), F.max("k").alias("last"))
        .orderBy("first")
        .collect()
    )
    firsts, lasts = [r["first"] for r in ends], [r["last"] for r in ends]
    starts = np.array(firsts)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(starts, keys.to_numpy(), side="right") - 1, 0), dtype="int32")

    def place(part, edge):
        return F.struct(part.cast("int").alias("range"), F.lit(edge).alias("edge"))

    places = [
        place(F.col("range"), 0),
        F.when(F.col(key).isin(lasts[:-1]), place(F.col("range") + 1, -1)),
        F.when(F.col(key).isin(firsts[1:]), place(F.col("range") - 1, 1)),
    ]
    if cyclic and firsts:
        places.append(F.when(F.col(key) == F.lit(firsts[0]), place(F.lit(len(ends) - 1), 1)))
    return (
        df.withColumn("range", range_of(F.col(key)) if ends else F.lit(0))
        .withColumn("place", F.explode(F.array_compact(F.array(*places))))
        .withColumns({"range": F.col("place.range"), "edge": F.col("place.edge")})
        .drop("place")
        .repartitionById(max(1, len(ends)), F.col("range"))
        .sortWithinPartitions("edge", key)
        .drop("range")
    )
