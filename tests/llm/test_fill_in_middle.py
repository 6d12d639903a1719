import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.fill_in_middle import MARKS, CharacterIndex, fill_in_middle, restored, word_starts

# Texts made up for the test; some imitate the marks.
TEXTS = [None, "", "a", "é", "two words", "naïve café, 漢字 and 😀!", "a<P>b", "<S", "x<M", "<<P", "ö" * 50, "plain ascii only " * 40]


def test_positions_convert_both_ways():
    for text in TEXTS:
        text = text or ""
        data = np.frombuffer(text.encode(), np.uint8)
        index = CharacterIndex(data)
        for i in range(len(text) + 1):
            at = len(text[:i].encode())
            assert (index.to_bytes(i), index.to_chars(at)) == (at, i)
        starts = [len(text[: m.start()].encode()) for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert word_starts(data).tolist() == starts


def _made(spark, **options):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 20)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = docs.select("doc_id", "text", fill_in_middle(F.col("doc_id"), F.col("text"), **options).alias("m"))
    output = F.col("m.output").cast("string")
    return made.select("doc_id", "text", "m.*", restored(output, F.col("m.form"), options.get("marks", MARKS)).alias("back")).collect()


def test_every_text_comes_back(spark):
    for options in ({}, {"whole_words": False}, {"marks": ("<|pre|>", "<|suf|>", "<|mid|>"), "percent": 100, "suffix_first": 50}):
        rows = _made(spark, **options)
        assert all(r.back == (r.text or "") for r in rows)
        assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_cuts_and_forms(spark):
    for r in _made(spark, whole_words=False, percent=100):
        text, output = r.text or "", r.output.decode()
        assert r.n_units == len(text)
        if not text or re.search("<[PSM]>", text):
            assert (r.form, output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
        assert output == (prefix + suffix if r.form == "psm" else suffix + prefix) + "<M>" + text[a:b]


def test_marks_that_could_arise_by_chance_are_refused():
    with pytest.raises(ValueError, match="again"):
        fill_in_middle(F.lit(1), F.lit("a"), marks=("|a|", "|b|", "|c|"))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0
