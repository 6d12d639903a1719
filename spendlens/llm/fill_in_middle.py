"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

Cuts are made in the text's UTF-8 bytes and told in characters. An index of the multibyte characters
alone, with the bytes each has too many, converts between the two; between them both run in step.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
FIELDS = "output binary, form string, n_units long, prefix_chars long, middle_chars long"


class CharacterIndex:
    """Places of a text's multibyte characters, to convert between byte and character positions."""

    def __init__(self, data: np.ndarray):
        self.in_bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.in_bytes]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.in_chars = self.in_bytes - self.excess[:-1]

    def to_chars(self, position: int) -> int:
        """Characters before a byte position that lies between two characters."""
        return int(position - self.excess[np.searchsorted(self.in_bytes, position)])

    def to_bytes(self, position: int) -> int:
        """Bytes before a character position."""
        return int(position + self.excess[np.searchsorted(self.in_chars, position)])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Byte positions at which a run of ASCII letters or another single character starts."""
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z")) & (data < 0x80)
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def rearranged(
    text: bytes, draws: list[int], whole_words: bool, percent: int, suffix_first: int, marks: tuple[str, str, str]
) -> tuple[bytes, str, int, int | None, int | None]:
    """One text's FIELDS, from four random numbers: two for the cuts, two for the form."""
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    starts = word_starts(data) if whole_words else None
    n = len(starts) if whole_words else len(data) - int(index.excess[-1])
    before, start, end = (m.encode() for m in marks)
    if not text or draws[2] % 100 >= percent or before in text or start in text or end in text:
        return text, "plain", n, None, None
    cuts = sorted(d % (n + 1) for d in draws[:2])
    if whole_words:
        first, second = (int(starts[c]) if c < n else len(text) for c in cuts)
        cuts = [index.to_chars(first), index.to_chars(second)]
    else:
        first, second = map(index.to_bytes, cuts)
    prefix, middle, suffix = before + text[:first], end + text[first:second], start + text[second:]
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return output, form, n, cuts[0], cuts[1] - cuts[0]


def fill_in_middle(
    id: Column,
    text: Column,
    seed: int = 1,
    whole_words: bool = True,
    percent: int = 90,
    suffix_first: int = 20,
    marks: tuple[str, str, str] = MARKS,
) -> Column:
    """Struct (output, form, n_units, prefix_chars, middle_chars) of each text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first``
    percent of those rearranged) or ``plain``: the text as it is, for 100 - ``percent`` percent of the
    texts and for those that are empty or hold a mark. Cuts lie between units: runs of ASCII letters and
    other single characters, or with ``whole_words=False`` all characters. ``output`` is UTF-8. Everything
    random follows from the seed and the id, so equal rows give equal results; a null id counts as an
    empty one and a null text as empty. Plain texts have no prefix_chars and middle_chars. A mark's first
    character must occur once in it, so that no mark can arise where a text and a mark meet.
    """
    if any(m.count(m[0]) > 1 for m in marks):
        raise ValueError(f"a mark's first character occurs in it again: {marks}")

    @F.pandas_udf(FIELDS)
    def of(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for own, data in zip(ids, texts):
            digest = hashlib.sha256(f"{seed}:{own}".encode()).digest()
            draws = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
            out.append(rearranged(bytes(data), draws, whole_words, percent, suffix_first, marks))
        frame = pd.DataFrame(out, columns=[f.split()[0] for f in FIELDS.split(", ")])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    empty = F.lit("")
    return of(F.coalesce(id.cast("string"), empty), F.coalesce(text, empty).cast("binary"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
