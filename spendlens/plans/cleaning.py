"""Cleaning of raw extract rows into typed transaction rows tagged with their folder's fiscal year.

The whole cleaning is one lazy plan: projection onto the kept columns, trimming and
not-available nulling, typed parsing, the folder-year lookup (a broadcast join behind a row
check) and keep-first deduplication. Only the deduplication shuffles, and where whole rows are wanted
(``wide``) only the rows whose key may be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_and_nullify
from ..operators.clean import coerce_columns
from ..operators.dedup import keep_first, keep_first_of_wide
from ..operators.marks import split_repeated
from ..schema import FULL_COLUMNS, KEPT_COLUMNS, KEY, RECORD_ID, SOURCE_FILE, SOURCE_YEAR
from ..sources.extracts import read_folders, read_harmonized

# Deduplication scopes: where a repeated transaction key counts as a duplicate.
SCOPES = ("file", "year", "global")
#: Most starts of blocks that are broadcast: some 100 bytes each.
BROADCAST_STARTS = 200_000


def folder_of(source_file):
    """Folder part of a ``<folder>/<file>`` path: everything before the first '/'."""
    return F.substring_index(source_file, "/", 1)


def tag_source_year(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Add ``source_fiscal_year`` from the folder table, matched on the file's folder.

    The folder table is a file-backed dimension (one row per fiscal-year folder), so the
    planner's size estimate from its file statistics decides the strategy: below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the transaction rows are not
    shuffled; above it the join falls back to a sort-merge join.
    """
    years = folders.select(F.col("folder_name").alias("__folder"), F.col("fiscal_year").cast("int").alias(SOURCE_YEAR))
    return (
        df.withColumn("__folder", folder_of(F.col(SOURCE_FILE)))
        .join(years, on="__folder", how="left")
        .drop("__folder")
    )


def clean_values(harmonized: DataFrame) -> DataFrame:
    """Trimmed, NA-nulled and typed kept columns, with the lineage columns unchanged."""
    return coerce_columns(harmonized.select(RECORD_ID, SOURCE_FILE, *KEPT_COLUMNS), KEPT_COLUMNS)


def cleaned_rows(harmonized: DataFrame, folders: DataFrame) -> DataFrame:
    """Every harmonized raw row cleaned and tagged, before any deduplication."""
    return tag_source_year(clean_values(harmonized), folders).select(*FULL_COLUMNS)


def _scope_keys(scope: str, key: str) -> list[str]:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    return {"file": [SOURCE_FILE, key], "year": [SOURCE_YEAR, key], "global": [key]}[scope]


def dedup_scope(rows: DataFrame, scope: str = "file") -> DataFrame:
    """Keep the first row (smallest record_id) per transaction key within the scope.

    ``file``: per source file (repeats in other files survive); ``year``: per source fiscal year;
    ``global``: over the whole input. All null keys count as one key.
    """
    return keep_first(rows, _scope_keys(scope, KEY), [RECORD_ID])


def clean_contracts(
    harmonized: DataFrame, folders: DataFrame, scope: str = "file", extra: Sequence[str] = (), wide: bool = False
) -> DataFrame:
    """Typed, tagged and deduplicated transaction rows: the clean table.

    Only the key is cleaned before the deduplication; every other value is trimmed and parsed after
    it, on the surviving rows only. The result equals cleaning first: deduplication depends only on
    the file, year, cleaned key and record_id. Set ``wide`` where all columns are used: the rows, other
    than those whose key may be repeated, are then not shuffled.
    """
    return clean_tagged(tag_source_year(harmonized, folders), scope, extra, wide)


def clean_tagged(rows: DataFrame, scope: str = "file", extra: Sequence[str] = (), wide: bool = False) -> DataFrame:
    """:func:`clean_contracts` for raw rows that already carry their source fiscal year.

    ``extra`` text columns of the input are trimmed, nulled and returned as well.
    """
    keyed = rows.withColumn("__key", trim_and_nullify(KEY))
    keep = keep_first_of_wide if wide else keep_first
    survivors = keep(keyed, _scope_keys(scope, "__key"), [RECORD_ID]).drop("__key")
    return coerce_columns(survivors, [*KEPT_COLUMNS, *extra]).select(*FULL_COLUMNS, *extra)


def chunk_starts(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Where blocks of ``chunk_size`` rows begin in each file, its rows being counted by record_id.

    One row per file and span of ``chunk_size`` record ids: the block that its first row belongs to, and the
    ids within it at which further blocks start. Spans wholly in a file's first block are left out, so
    small files have none. A span holds at most ``chunk_size`` rows, as record ids are unique; only spans in
    which a block starts are numbered row by row.
    """
    ids = rows.select(SOURCE_FILE, RECORD_ID, F.expr(f"{RECORD_ID} div {chunk_size}").alias("span"))
    earlier = Window.partitionBy(SOURCE_FILE).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = ids.groupBy(SOURCE_FILE, "span").agg(F.count(F.lit(1)).alias("n"))
    spans = spans.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    spans = spans.where(F.col("before") + F.col("n") > chunk_size).select(
        F.col(SOURCE_FILE).alias("__file"), F.col("span").alias("__span"), "before", "n", F.expr(f"before div {chunk_size}").alias("__first")
    ).checkpoint()

    same = F.col(SOURCE_FILE).eqNullSafe(F.col("__file")) & (F.col("span") == F.col("__span"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("__file", "__span").orderBy(RECORD_ID)) - 1
    numbered = ids.join(spans.where(f"(before + n - 1) div {chunk_size} > __first"), same).withColumn("place", place)
    starts = numbered.where((F.col("place") % chunk_size == 0) & (F.col("place") > F.col("before")))
    starts = starts.groupBy(F.col("__file").alias("file"), F.col("__span").alias("at")).agg(F.collect_list(RECORD_ID).alias("__starts"))
    same = F.col("__file").eqNullSafe(F.col("file")) & (F.col("__span") == F.col("at"))
    return spans.join(starts, same, "left").select("__file", "__span", "__first", "__starts")


def clean_contracts_chunked(harmonized: DataFrame, folders: DataFrame, chunk_size: int) -> DataFrame:
    """Clean rows deduplicated only within consecutive blocks of ``chunk_size`` raw rows per file.

    A row's block is floor(position / chunk_size), its position counting every raw row of its
    file by record_id. Only the places where blocks start are joined to the rows, and only rows whose (file,
    block, key) may be repeated are shuffled. Files of at most ``chunk_size`` rows give the per-file result.
    """
    starts = chunk_starts(harmonized, chunk_size).checkpoint()
    if starts.count() <= BROADCAST_STARTS:
        starts = F.broadcast(starts)
    same = F.col(SOURCE_FILE).eqNullSafe(F.col("__file")) & (F.expr(f"{RECORD_ID} div {chunk_size}") == F.col("__span"))
    begun = F.size(F.filter(F.coalesce("__starts", F.array().cast("array<bigint>")), lambda s: s <= F.col(RECORD_ID)))
    chunked = harmonized.join(starts, same, "left").withColumn("__chunk", F.coalesce(F.col("__first") + begun, F.lit(0)))
    keyed = tag_source_year(chunked.drop("__file", "__span", "__first", "__starts"), folders)
    keyed = keyed.withColumn("__key", trim_and_nullify(KEY))
    survivors = keep_first_of_wide(keyed, [SOURCE_FILE, "__chunk", "__key"], [RECORD_ID])
    return coerce_columns(survivors, KEPT_COLUMNS).select(*FULL_COLUMNS)


def dropped_duplicates(harmonized: DataFrame) -> DataFrame:
    """Rows per-file deduplication drops, with the kept row's record_id and a same-payload flag.

    Rows whose (file, cleaned key) surely occurs once are left out first, without a shuffle. Groups are then
    found on narrow columns: (file, cleaned key) -> rows and smallest record_id, combined
    map-side, keeping only groups with repeats. Only rows of those groups
    are then cleaned and compared with their group's kept row (all 38 kept columns, null equal
    to null), so the expensive work scales with the duplicates, not with the table. They are
    checkpointed, as dropped and kept rows both come from them.
    """
    keyed, _ = split_repeated(harmonized.withColumn("__key", trim_and_nullify(KEY)), [SOURCE_FILE, "__key"])
    groups = (
        keyed.groupBy(F.col(SOURCE_FILE).alias("__gfile"), F.col("__key").alias("__gkey"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min(RECORD_ID).alias("kept_record_id"))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    cond = [F.col(SOURCE_FILE) == F.col("__gfile"), F.col("__key").eqNullSafe(F.col("__gkey"))]
    members = keyed.join(groups, on=cond, how="inner").drop("__gfile", "__gkey", "__key")
    cleaned = coerce_columns(members, KEPT_COLUMNS).checkpoint()
    kept = cleaned.where(F.col(RECORD_ID) == F.col("kept_record_id")).select(
        F.col(RECORD_ID).alias("__kid"), *[F.col(c).alias(f"__k_{c}") for c in KEPT_COLUMNS]
    )
    dropped = cleaned.where(F.col(RECORD_ID) != F.col("kept_record_id"))
    joined = dropped.join(kept, F.col("kept_record_id") == F.col("__kid"), "inner")
    same = F.lit(True)
    for c in KEPT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    return joined.select(RECORD_ID, SOURCE_FILE, KEY, "kept_record_id", same.alias("same_payload"))


def clean_from_extracts(
    spark: SparkSession, data_dir: str, scope: str = "file", extra: Sequence[str] = (), wide: bool = False
) -> DataFrame:
    """The clean table of ``data_dir``'s extracts: the rows of the full master."""
    return clean_contracts(read_harmonized(spark, data_dir, extra), read_folders(spark, data_dir), scope, extra, wide)


def rows_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows that equal one of a few ``places`` in all columns of ``places``, null equal to null."""
    few = F.broadcast(places.toDF(*[f"__at_{c}" for c in places.columns]))
    return rows.join(few, [F.col(c).eqNullSafe(F.col(f"__at_{c}")) for c in places.columns], "left_semi")


def clean_rows_at(spark: SparkSession, data_dir: str, places: DataFrame) -> DataFrame:
    """The full master's rows at a few ``places`` (source_file, record_id, cleaned key); no others are cleaned.

    The places must be those of master rows, which are the first of their key in their file.
    """
    raw = rows_at(read_harmonized(spark, data_dir), places.select(SOURCE_FILE, RECORD_ID))
    return rows_at(clean_contracts(raw, read_folders(spark, data_dir)), places)
