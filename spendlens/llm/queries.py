"""Jobs over the text tables of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import benchmark_passages
from .fill_in_middle import fill_in_middle, restored
from .languages import language_column, learn_languages
from .main_text import extract_main_text
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .pseudonyms import pseudonymise
from .simhash import simhash_groups

#: Session setting with the secret key of all pseudonyms, in hexadecimal digits.
KEY_SETTING = "spendlens.pseudonym.key"
#: Part of the corpus that a mixture holds, and the weight of each language; others have weight 1.
MIX_SHARE = 0.8
LANGUAGE_WEIGHTS = {("en",): 4.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 2.0}


def pseudonym_key(spark: SparkSession) -> bytes:
    """The session's secret key; without one, a random key is set, good for this session only."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return bytes.fromhex(spark.conf.get(KEY_SETTING))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and the number of replacements in each."""
    return pseudonymise(_documents(spark, data_dir), pseudonym_key(spark))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicate_groups(_documents(spark, data_dir), words=2, percent=80)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter of documents that is held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    found = language_column(F.col("text"), learn_languages(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, or a close copy of one, and where."""
    return benchmark_passages(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that languages, and the sources within each, have their shares of the words."""
    return mix_sources(_documents(spark, data_dir), ["lang", "source"], LANGUAGE_WEIGHTS, MIX_SHARE)


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of four-word runs are nearly equal."""
    groups = simhash_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with hashes of the example and of its text."""
    docs = _documents(spark, data_dir).select("doc_id", fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    output = F.col("output").cast("string")
    return docs.select("doc_id", "made.*").select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(output, F.col("form")), 256).alias("restored_sha256"),
    )
