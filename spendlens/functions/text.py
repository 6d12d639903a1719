"""Text cleaning expressions: Unicode trimming, placeholder and not-available tokens, name normalising.

Each function takes a column name and returns a Column built from one Spark SQL expression, so
a wide table's cleaning costs one expression per column to construct; the ``*_sql`` helpers
return the expression text for composing larger expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: ASCII tab to carriage return, the four
# information separators, space, next line, no-break space, Ogham space mark, the eleven
# en/em-width spaces, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder spellings that stand for "no value" in free text (case-sensitive).
TEXT_SENTINELS = ["", "nan", "None"]

# The nineteen default not-available spellings of common CSV readers (case-sensitive).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal (non-ASCII and controls as \\u escapes)."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ch < " " or ord(ch) > 126:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


WHITESPACE_SQL = sql_string(UNICODE_WHITESPACE)


def trim_sql(expr: str) -> str:
    return f"btrim({expr}, {WHITESPACE_SQL})"


def null_if_token_sql(expr: str, tokens: list[str]) -> str:
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {expr} IN ({listed}) THEN NULL ELSE {expr} END"


def trim_unicode(name: str) -> Column:
    """Strip leading and trailing Unicode white space; inner white space is kept, null stays null."""
    return F.expr(trim_sql(quote_name(name)))


def null_if_token(name: str, tokens: list[str]) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    return F.expr(null_if_token_sql(quote_name(name), tokens))


def trim_and_nullify(name: str, tokens: list[str] = NA_TOKENS) -> Column:
    """Trim, then turn any of ``tokens`` (default: the not-available spellings) into null."""
    return F.expr(null_if_token_sql(trim_sql(quote_name(name)), tokens))


def normalize_name(name: str) -> Column:
    """Standard snake-case column name: trimmed, lower-cased, each space an underscore."""
    return F.expr(f"replace(lower({trim_sql(quote_name(name))}), ' ', '_')")
