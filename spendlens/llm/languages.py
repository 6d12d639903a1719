"""Language identification with Bloom filters that hold the n-grams of all languages at once.

The filters are bit-sliced: slot s of one array holds, as a bitmask, the languages whose filter has
bit s set; every 64 languages take one array. Looking up an n-gram therefore yields every language that contains it, at the cost of a
single filter. A text's language is the one that contains most of its n-grams, after subtracting the
hits that its filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import GOLDEN, U64, mix, slices

#: Characters of an n-gram, slots of the filters and hash functions that set a bit each.
GRAM, SLOTS, HASHES = 4, 1 << 19, 2
#: Labelled documents that each language's filter is learned from, at most.
SAMPLE = 500
#: Share of a language's sampled documents that an n-gram must occur in.
COMMON = 0.02
#: Characters scored at a time.
CHUNK = 500_000
WORDS = regex.compile(r"\p{L}+")


@dataclass
class LanguageFilters:
    """``slots`` of language bitmasks, a row for every 64 languages, and each filter's chance of a false hit."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _letters(text: str | None) -> np.ndarray:
    """Code points of a text's lower-case words, a space around each; empty without letters."""
    words = WORDS.findall((text or "").lower())
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32) if words else np.zeros(0, np.uint32)


def _grams(letters: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that starts at each character but the last ones."""
    count = max(0, len(letters) - GRAM + 1)
    grams = np.zeros(count, dtype=U64)
    for i in range(GRAM):
        grams = grams * U64(0x110001) + letters[i : i + count]
    return mix(grams * GOLDEN)


def _spots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield ((grams >> U64(20 * i)) % U64(SLOTS)).astype(np.int64)


def learn_languages(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters of the languages in ``labelled``, from at most SAMPLE documents of each.

    The sample is the same for the same rows. Rows with a null language or text are left out. Without
    labelled rows there are no languages, and every text is undetermined.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy(lang).orderBy(F.xxhash64(id), id)
    chosen = known.select(id, lang).withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE)
    rows = known.select(id, lang, text).join(F.broadcast(chosen.select(id).distinct()), id).toLocalIterator()
    seen: dict[str, list[np.ndarray]] = {}
    for row in rows:
        seen.setdefault(row[lang], []).append(np.unique(_grams(_letters(row[text]))))
    languages = sorted(seen)
    slots = np.zeros((-(-len(languages) // 64), SLOTS), dtype=U64)
    for i, language in enumerate(languages):
        grams, counts = np.unique(np.concatenate(seen[language]), return_counts=True)
        for spots in _spots(grams[counts >= COMMON * len(seen[language])]):
            np.bitwise_or.at(slots[i // 64], spots, U64(1 << i % 64))
    fill = np.array([((slots[i // 64] >> U64(i % 64)) & U64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, slots, fill**HASHES)


def identify(texts: list[str | None], filters: LanguageFilters) -> list[tuple[str, float]]:
    """(language, score) of each text; ``und`` and 0 for a text without letters.

    The score is the share of the text's n-grams that the language contains, 0 if no language has
    any. Ties go to the language first in the alphabet.
    """
    found = [("und", 0.0)] * len(texts)
    letters = [_letters(t) for t in texts]
    full = [i for i, x in enumerate(letters) if len(x)]
    if not full or not filters.languages:
        return found
    grams = [_grams(np.pad(letters[i], (0, max(0, GRAM - len(letters[i]))), constant_values=32)) for i in full]
    sizes = np.array([len(g) for g in grams])
    hits = np.full((len(filters.slots), sizes.sum()), ~U64(0))
    for spots in _spots(np.concatenate(grams)):
        hits &= filters.slots[:, spots]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    bits = ((hits[i // 64] >> U64(i % 64)) & U64(1) for i in range(len(filters.languages)))
    counts = np.stack([np.add.reduceat(b, starts).astype(float) for b in bits], axis=1)
    shares = np.clip((counts / sizes[:, None] - filters.chance) / (1 - filters.chance), 0, 1)
    for i, row in zip(full, shares):
        found[i] = (filters.languages[int(row.argmax())], float(row.max()))
    return found


def language_column(text: Column, filters: LanguageFilters) -> Column:
    """Struct (lang, score) of each text."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for part in slices([len(t or "") for t in texts], CHUNK):
            out += identify(list(texts[part]), filters)
        return pd.DataFrame(out, columns=["lang", "score"])

    # Marked so that a filter on the result is not moved below it, which would identify each text twice.
    return of.asNondeterministic()(text)
