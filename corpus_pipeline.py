"""Documents to training mixture: the corpus operators one after the other.

Each stage takes all documents that the one before kept and returns those it
keeps. The stages know a document by its id and text together, so tables with
repeated or missing ids work too.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontaminate import contaminated_words, item_words
from skyledger.llm.languages import UNKNOWN, language_of, learned_from
from skyledger.llm.mixture import mix
from skyledger.llm.secret_scan import find_secrets, redact
from skyledger.llm.simhash import near_duplicates
from skyledger.llm.text import broadcast_up_to, first_words, row_key, settled, share_package, table
from skyledger.session import scratch_folder

KEY = "_row_key"
WINDOW_WORDS = 10


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, row_key(F.col("doc_id"), F.col("text")))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Names the language of documents that lack one, and drops those without any.

    Null texts and texts without a letter have no language. A ``lang`` that is
    there stays. If no document names its language, nothing can be learned:
    only the documents without a letter go. Rows that repeat agree, an empty
    table stays empty, and other columns stay as they are.
    """
    share_package(spark)
    model = learned_from(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    read = docs.withColumn(KEY, language_of(F.col("text"), model)["lang"]).where(F.col(KEY) != UNKNOWN)
    return read.withColumn("lang", F.coalesce("lang", KEY)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group; rows that repeat in full stay once.

    Null, empty and blank texts are one group. An empty table stays empty, and
    other columns stay as they are.
    """
    share_package(spark)
    kept = near_duplicates(docs).where("key = kept_key").select(F.col("key").alias(KEY)).distinct()
    return keyed(docs).join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a ten-word window of a benchmark item.

    Items of fewer words are left out: a text that says "yes" has not leaked
    the answer "Yes". Null texts hold nothing, rows that repeat agree, and an
    empty table stays empty; other columns stay as they are.
    """
    items = table(spark, folder, "benchmark").where(F.size(item_words(F.col("text"))) >= WINDOW_WORDS)
    found = contaminated_words(docs, items, window_words=WINDOW_WORDS)
    leaks = settled(found.where("n_hit > 0").select(F.col("key").alias(KEY)).distinct())
    return keyed(docs).join(broadcast_up_to(leaks, 500_000), KEY, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document, with a mark in place of each secret; ``n_chars`` follows the new text.

    Null and empty texts stay as they are, rows that repeat are treated alike,
    and an empty table stays empty. A column named ``secrets`` keeps its values.
    """
    names = docs.columns
    docs = docs.withColumnRenamed("secrets", KEY)
    found = find_secrets(docs).withColumn("text", redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.drop("secrets").withColumnRenamed(KEY, "secrets").select(names)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of the mixture: a row per copy, so that each source's words come to its ``target``.

    A document that the mixture takes several times comes out as often, and one
    that it takes in part is cut after the words taken; ``n_chars`` follows the
    cut. ``taken`` is the number of words in the row's text. Columns already
    named ``taken`` and ``target`` are replaced. Texts without a word, null ones
    included, are never taken; rows that repeat count once; an empty table stays
    empty.
    """
    docs = docs.drop("taken", "target")
    # The source is part of the key: equal texts of two sources count towards different targets.
    rows = docs.withColumn(KEY, row_key(F.to_json(F.struct("doc_id", "source")), F.col("text")))
    shares = (
        mix(rows, row_id=KEY)
        .groupBy(F.col("doc_id").alias(KEY))
        .agg(F.sum("taken").alias("_words"), F.max("size").alias("_size"), F.max("target").alias("_target"))
        .where("_words > 0")
    )
    copies = (
        rows.join(shares, KEY)
        .dropDuplicates([KEY])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("_words") / F.col("_size")))))
        .withColumn("_taken", F.least("_size", F.col("_words") - (F.col("_copy") - 1) * F.col("_size")))
    )
    cut = F.col("_taken") < F.col("_size")
    copies = copies.withColumn("text", F.when(cut, first_words(F.col("text"), F.col("_taken"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        copies = copies.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return copies.select(*docs.columns, F.col("_taken").alias("taken"), F.col("_target").alias("target"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_languages),
    ("simhash_near_dedup", one_of_each_group),
    ("benchmark_decontamination", free_of_benchmarks),
    ("secret_scan", without_secrets),
    ("source_mixing", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is written and read again by the next."""
    docs = table(spark, folder, "documents")
    written = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(written, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
