"""Fiscal-year and growth arithmetic shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year(date_col: str | Column, start_month: int = 10) -> Column:
    """Fiscal year of a date: its calendar year, plus one from ``start_month`` on."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if start_month <= 1:
        return F.year(d)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def growth_pct(base: Column, current: Column) -> Column:
    """Percent growth 100 * (current - base) / base when base > 0, otherwise null."""
    b = base.cast("double")
    return F.when(base > 0, F.lit(100.0) * (current.cast("double") - b) / b)


def net_sum(amount: str | Column) -> Column:
    """Net sum of a money column with null amounts counted as zero (an all-null group totals 0)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(a), F.lit(0).cast("decimal(30,2)")).cast("decimal(30,2)")
