"""URL filter: host and path rules first, then a large list of blocked URLs behind a Bloom filter.

The blocked Bloom filter is a small table of 256-bit blocks, each URL's bits lying in one block. It
clears most URLs next to where they are read; only possible hits are shuffled to be compared with
the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter: at most 65,536 rows of four 64-bit words (4 MB), right for two million URLs.
#: A longer list makes more false positives, which cost time but no accuracy.
BLOCKS = 1 << 16
WORDS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query of a URL; all empty if it is null or lacks ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\??([^#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for a page's addresses: no scheme, ``www.``, fragment, tracking value or last slash."""
    host, path, query = url_parts(url)
    kept = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref)=[^&]*", "")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""), F.lit("?"), kept)


def _place(url: str) -> tuple[Column, list[Column]]:
    """Block of a URL and its bit in each of the block's words."""
    hashed = F.xxhash64(F.lit("bits"), F.col(url))
    spots = [F.shiftright(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), spot) for spot in spots]
    return F.pmod(F.xxhash64(url), F.lit(BLOCKS)).cast("int"), bits


def bloom_filter(urls: DataFrame, url: str) -> DataFrame:
    """Filter of the URLs in a column: a row per block in use, with its words."""
    block, bits = _place(url)
    words = [F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(bits)]
    return urls.groupBy(block.alias("block")).agg(*words)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Rule and verdict of the longest of ``rules`` (verdict, host, path) that fits, else null.

    A rule fits its host and the hosts below it, for paths that start with the rule's path.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), host).endswith(f".{own}") & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]], id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Verdict on every URL: that of its rule, else ``block`` if ``listed`` holds it, else ``allow``.

    ``listed`` has a column ``url`` in any spelling. Returns the id, host, path, rule (null if none
    fits) and verdict of each row of ``pages``; a null URL or one without ``://`` has an empty host
    and path and is allowed.
    """
    host, path, _ = url_parts(F.col(url))
    rows = pages.select(F.col(id), F.col(url), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("canonical", F.when(F.col("found").isNull() & (F.col("host") != ""), canonical_url(F.col(url))))
    blocked = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical != '?'").distinct()

    block, bits = _place("canonical")
    probed = rows.withColumn("block", block).join(F.broadcast(bloom_filter(blocked, "canonical")), "block", "left")
    possible = reduce(and_, [F.col(f"word{i}").bitwiseAND(bit) == bit for i, bit in enumerate(bits)])
    possible = F.coalesce(possible & F.col("canonical").isNotNull(), F.lit(False))
    hits = probed.where(possible).join(blocked.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = probed.where(~possible).withColumn("listed", F.lit(False)).unionByName(hits)
    other = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(
        id, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", other).alias("verdict")
    )
