"""Strict, exception-free parsers for money, whole numbers, dates and timestamps.

Every parser returns null for text it does not accept instead of failing, whatever the
session's ANSI setting is: the layout is validated with one regular expression, parts are
taken by position, and only ``try_`` casts and constructors are used. Each function takes a
column name and returns one Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import quote_name, sql_string

# Plain decimal number: optional sign, digits, optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Digits before and after the point of such a number, and its exponent.
DIGITS_PATTERN = r"^[+-]?([0-9]+)\.?([0-9]*)"
EXPONENT_PATTERN = r"[eE]([+-]?[0-9]+)$"
# The usual spelling of a whole number, which needs no look at fraction and exponent.
SHORT_INTEGER_PATTERN = r"^[0-9]{1,9}(\.0*)?$"
# Calendar date as yyyy-MM-dd, optionally followed by one space and a valid HH:mm:ss.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
# Calendar date as M/d/yyyy with one- or two-digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Instant as yyyy-MM-dd HH:mm:ss, up to six fraction digits, optional +hh or +hh:mm offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}(:[0-9]{2})?)?$"


def money_sql(c: str) -> str:
    return f"CASE WHEN {c} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({c} AS DECIMAL(20,2)) END"


def integer_sql(c: str) -> str:
    fraction = f"regexp_extract({c}, {sql_string(DIGITS_PATTERN)}, 2)"
    digits = f"concat(regexp_extract({c}, {sql_string(DIGITS_PATTERN)}, 1), {fraction})"
    exponent = f"regexp_extract({c}, {sql_string(EXPONENT_PATTERN)}, 1)"
    shift = f"coalesce(try_cast({exponent} AS INT), IF({exponent} LIKE '-%', -1000000000, 0))"
    after_point = f"right({digits}, greatest(length({fraction}) - {shift}, 0))"
    return (
        f"CASE WHEN {c} RLIKE {sql_string(SHORT_INTEGER_PATTERN)} THEN try_cast(substring_index({c}, '.', 1) AS INT) "
        f"WHEN {c} RLIKE {sql_string(NUMBER_PATTERN)} AND {after_point} RLIKE '^0*$' "
        f"THEN try_cast(try_cast({c} AS DECIMAL(38,18)) AS INT) END"
    )


def date_sql(c: str) -> str:
    us = (
        f"CAST(try_make_timestamp_ntz(try_cast(split_part({c}, '/', 3) AS INT), "
        f"try_cast(split_part({c}, '/', 1) AS INT), try_cast(split_part({c}, '/', 2) AS INT), 0, 0, 0) AS DATE)"
    )
    return (
        f"CASE WHEN {c} RLIKE {sql_string(ISO_DATE_PATTERN)} THEN try_cast(substring({c}, 1, 10) AS DATE) "
        f"WHEN {c} RLIKE {sql_string(US_DATE_PATTERN)} THEN {us} END"
    )


def timestamp_sql(c: str) -> str:
    tail = f"substring({c}, 20, 20)"
    zoned = f"IF(contains({tail}, '+') OR contains({tail}, '-'), {c}, concat({c}, 'Z'))"
    return (
        f"CASE WHEN {c} RLIKE {sql_string(TIMESTAMP_PATTERN)} AND substring({c}, 18, 2) < '60' "
        f"THEN try_cast({zoned} AS TIMESTAMP) END"
    )


def parse_money(name: str) -> Column:
    """Decimal(20,2) rounded half away from zero; bad syntax or |value| >= 1e18 gives null."""
    return F.expr(money_sql(quote_name(name)))


def parse_integer(name: str) -> Column:
    """Int when the number is integral ('2021.0' -> 2021); '2.5', text or overflow give null."""
    return F.expr(integer_sql(quote_name(name)))


def parse_date(name: str) -> Column:
    """Date from yyyy-MM-dd[ HH:mm:ss] or M/d/yyyy; impossible calendar dates or times give null."""
    return F.expr(date_sql(quote_name(name)))


def parse_timestamp(name: str) -> Column:
    """UTC instant from yyyy-MM-dd HH:mm:ss[.ffffff][+hh[:mm]]; no offset means UTC."""
    return F.expr(timestamp_sql(quote_name(name)))
