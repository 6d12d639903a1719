import random

from pyspark.sql import functions as F

from spendlens.llm.languages import language_column, learn_languages

SCHEMA = "doc_id long, text string, lang string, score int"
SYLLABLES = {"aa": "ba ke mi ro tu", "bb": "sche un ver keit ich", "cc": "ção não lha ém ou"}


def rows_of(count: int) -> list[tuple]:
    """Texts of invented languages, each with syllables of its own."""
    random.seed(5)
    rows = []
    for i in range(count):
        lang = random.choice(list(SYLLABLES))
        words = ["".join(random.choices(SYLLABLES[lang].split(), k=random.randint(1, 4))) for _ in range(20)]
        rows.append((i, " ".join(words), lang, 0))
    return rows


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(rows_of(300), SCHEMA)
    filters = learn_languages(docs.where("doc_id % 3 > 0"))
    held = docs.where("doc_id % 3 = 0").select("lang", language_column(F.col("text"), filters).alias("found"))
    assert held.where("lang != found.lang or found.score not between 0.5 and 1").count() == 0


def test_odd_texts(spark):
    filters = learn_languages(spark.createDataFrame(rows_of(60) + [(99, None, "aa", 0), (98, "ba", None, 0)], SCHEMA))
    texts = [None, "", "12 - ² _", "漢字", "ba", "ver keit " * 100_000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = found.select("n", language_column(F.col("text"), filters).alias("f")).orderBy("n").collect()
    langs = [r.f.lang for r in found]
    assert langs[:3] == ["und"] * 3 and langs[3] in SYLLABLES and langs[4:] == ["aa", "bb"]


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = spark.createDataFrame([("text",)], "text string").select(language_column(F.col("text"), learn_languages(empty)))
    assert found.first()[0].lang == "und"


def test_more_than_64_languages(spark):
    letters = [chr(0x4E00 + i) for i in range(600)]
    rows = [(i, " ".join(letters[i % 100 * 6 : i % 100 * 6 + 6]) * 3, f"l{i % 100:02}", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    filters = learn_languages(docs)
    assert len(filters.languages) == 100
    assert docs.select("lang", language_column(F.col("text"), filters).alias("f")).where("lang != f.lang").count() == 0
