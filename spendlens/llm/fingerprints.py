"""I-Match fingerprints: hashes of the mid-frequency terms that randomised lexicon subsets keep.

A document's terms outside a band of document frequency say little about it: common ones occur
everywhere, rare ones are often typing errors. The terms inside the band form the lexicon. Each
random subset of the lexicon hashes the document's terms that fall into it; a changed word breaks
only the subsets that hold it, so the share of equal hashes shows how alike two documents are.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import GOLDEN, U64, mix

#: Share of documents that a lexicon term occurs in, from and to.
BAND = (0.0005, 0.2)
#: Lexicon subsets compared at each sampling rate.
SUBSETS = 32


def term_hashes(text: str) -> np.ndarray:
    """Sorted hashes of the distinct lower-case terms of a text."""
    terms = set(text.lower().encode("utf-8", "surrogatepass").split())
    return np.sort(np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), dtype=U64, count=len(terms)))


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose document frequency lies in ``band``, counted over all documents.

    The result is small at any corpus size: documents with D distinct terms on average have at most
    D / band[0] such terms. Null texts have no terms.
    """
    n = docs.count()
    terms = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[ \t-\r]+"))).alias("term"))
    counts = terms.where("term != ''").groupBy(F.xxhash64("term").alias("h")).count()
    kept = counts.where(F.col("count").between(band[0] * n, band[1] * n)).select("h").toArrow()
    return np.sort(kept["h"].to_numpy().astype(np.int64).view(U64))


def fingerprint(text: str | None, terms: np.ndarray) -> str:
    """Fingerprint of one text: a level digit, the hash of all its lexicon terms, then subset hashes.

    At level k a subset keeps each term with probability 4**-k. A text is hashed at the level where
    a subset keeps about one of its terms and at the next sparser one, so texts of any length can be
    compared. A text with no lexicon term uses all of its terms; one without words has no subset hash.
    """
    found = term_hashes(text or "")
    if len(found) and len(terms):
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        inside = terms[at] == found
        found = found[inside] if inside.any() else found
    level = round(math.log(max(1, len(found)), 4))
    codes = []
    for k in (level, level + 1):
        seeds = mix(np.arange(k * SUBSETS + 1, (k + 1) * SUBSETS + 1, dtype=U64) * GOLDEN)
        drawn = mix(found[:, None] ^ seeds)
        inside = drawn <= U64((2**64 - 1) >> (2 * k))
        joined = np.where(inside, mix(drawn + GOLDEN), U64(0)).sum(axis=0, dtype=U64)
        codes.append(np.where(inside.any(axis=0), mix(joined) % U64(65535) + U64(1), U64(0)))
    whole = hashlib.blake2b(found.tobytes(), digest_size=8).hexdigest()
    return f"{level:x}{whole}{np.concatenate(codes).astype('>u2').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """Share of the subset hashes that two fingerprints have in common, from 0 to 1.

    Subsets that hold a term of neither text don't count. Texts whose term counts lie further apart
    than neighbouring levels have nothing in common; equal fingerprints give 1.
    """
    if a == b:
        return 1.0
    step = int(a[0], 16) - int(b[0], 16)
    if abs(step) > 1:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f[17:]), dtype=">u2") for f in (a, b))
    if step:
        x, y = (x[:SUBSETS], y[SUBSETS:]) if step > 0 else (x[SUBSETS:], y[:SUBSETS])
    either = (x > 0) | (y > 0)
    return float((x == y)[either].mean()) if either.any() else 0.0


def fingerprint_column(text: Column, terms: np.ndarray) -> Column:
    """Fingerprints of a text column under a lexicon; null counts as an empty text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, terms) for t in texts], dtype=object)

    return of(text)


def likeness_column(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns."""

    @F.pandas_udf("double")
    def of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(*pair) for pair in zip(x, y)], dtype="float64")

    return of(a, b)
