"""Column-wise cleaning steps, each a DataFrame -> DataFrame function over named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import date_sql, integer_sql, money_sql, timestamp_sql
from ..functions.text import (
    NA_TOKENS,
    TEXT_SENTINELS,
    null_if_token,
    quote_name,
    trim_unicode,
)
from ..schema import DATE_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS, TIMESTAMP_COLUMNS


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [n for n, t in df.dtypes if t == "string" and n not in exclude]


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip Unicode white space from both ends of each listed column (absent ones are skipped)."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: trim_unicode(c) for c in present})


def nullify_sentinels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim, then null the placeholder spellings '', 'nan' and 'None' (case-sensitive)."""
    present = [c for c in cols if c in df.columns]
    return trim_columns(df, present).withColumns({c: null_if_token(c, TEXT_SENTINELS) for c in present})


def nullify_na_tokens(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim, then null the nineteen not-available spellings (case-sensitive)."""
    present = [c for c in cols if c in df.columns]
    return trim_columns(df, present).withColumns({c: null_if_token(c, NA_TOKENS) for c in present})


def parse_clean_text(name: str, column: str | None = None) -> Column:
    """Typed value of kept column ``name`` from already trimmed, NA-nulled text in ``column``."""
    c = quote_name(column or name)
    if name in MONEY_COLUMNS:
        return F.expr(money_sql(c))
    if name in INTEGER_COLUMNS:
        return F.expr(integer_sql(c))
    if name in DATE_COLUMNS:
        return F.expr(date_sql(c))
    if name in TIMESTAMP_COLUMNS:
        return F.expr(timestamp_sql(c))
    return F.col(column or name)


def coerce_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each listed raw text column by its cleaned, typed value, in three projections.

    Trimming, token nulling and parsing are separate projections over column references, so
    each value is trimmed once and each parser reads a plain column; Catalyst keeps the
    projections apart rather than copying the trim into every reference (expensive
    expressions referenced more than once are not collapsed).
    """
    present = [c for c in cols if c in df.columns]
    trimmed = df.withColumns({c: trim_unicode(c) for c in present})
    nulled = trimmed.withColumns({c: null_if_token(c, NA_TOKENS) for c in present})
    return nulled.withColumns({c: parse_clean_text(c) for c in present})
