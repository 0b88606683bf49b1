"""Benchmark decontamination by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A text can hold
a window only if it holds all its shingles, so one necessary shingle - the
rarest in the corpus - is enough to find every candidate. Shingles of the
documents are joined with those prefixes only; the window must then fit
between the ends of the document, and its words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import ascii_lower, broadcast_up_to, row_key, settled, table

SHINGLE_WORDS = 3
# A table of shingles is sent to every task only up to this many rows of a few dozen bytes each.
BROADCAST_ROWS = 200_000


def item_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def hashed_shingles(words: Column, width: int) -> Column:
    """A hash for the ``width`` words that begin at each word; the last ones are cut short and match nothing."""
    return F.transform(words, lambda w, i: F.xxhash64(F.lit(width), w, *[F.get(words, i + k) for k in range(1, width)]))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window_words: int) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words), ``size`` and ``items`` that hold it."""
    words = benchmark.select(F.col(item_id).cast("string").alias("item"), item_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select(F.coalesce("item", F.lit("")).alias("item"), "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item").alias("items"))
        .withColumn("size", F.size("window"))
    )


def contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    row_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """Where benchmark windows occur in each document.

    Returns one row per row of ``docs``: ``doc_id``, ``key`` (of id and text),
    ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (sorted
    ids of items with an occurring window). An item shorter than a window, but
    not empty, is one window.

    Null and empty texts have no words and no hits; null or empty items have no
    windows. Items that repeat an id count once, and a null item id reads as
    empty. Rows that repeat agree. An empty benchmark hits nothing, an empty
    table gives an empty result. Other columns are ignored, whatever their names.
    """
    windows = settled(benchmark_windows(benchmark, item_id, item_text, window_words))
    widths = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect())
    keyed = docs.select(F.col(row_id).alias("doc_id"), F.col(text).alias("text")).withColumn(
        "key", row_key(F.col("doc_id"), F.col("text"))
    )
    if not widths:
        return keyed.select(
            "doc_id",
            "key",
            F.size(item_words(F.col("text"))).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
        )

    def shingles(rows: DataFrame, words: str, width: int, *keep: str) -> DataFrame:
        return rows.select(*keep, F.posexplode(hashed_shingles(F.col(words), width)).alias("at", "gram"))

    split = keyed.select("key", item_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    in_docs, in_windows = None, None
    for width in widths:  # three at most, and one unless some item has fewer words than a shingle
        sized = windows.where(F.least("size", F.lit(SHINGLE_WORDS)) == width)
        mine = shingles(sized, "window", width, "window", "size", "items").where(F.col("at") <= F.col("size") - width)
        theirs = shingles(split, "words", width, "key", "n_words")
        in_windows = mine if in_windows is None else in_windows.unionByName(mine)
        in_docs = theirs if in_docs is None else in_docs.unionByName(theirs)

    rarity = (
        in_docs.select("gram")
        .join(broadcast_up_to(in_windows.select("gram").distinct(), BROADCAST_ROWS), "gram")
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prefixes = settled(
        in_windows.join(rarity, "gram", "left")
        .groupBy("window", "size", "items")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "at")).alias("rarest"))
        .where("rarest.n > 0")  # a shingle that no document holds rules its windows out
        .select(F.col("rarest.gram").alias("gram"), F.col("rarest.at").alias("offset"), "window", "size", "items")
    )
    start = F.col("at") - F.col("offset")
    candidates = (
        in_docs.join(broadcast_up_to(prefixes, BROADCAST_ROWS), "gram")
        .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .groupBy(F.col("key").alias("found_key"))
        .agg(F.collect_set(F.struct(start.alias("start"), "size", "window", "items")).alias("candidates"))
    )
    checked = (
        keyed.join(candidates, F.col("key") == F.col("found_key"), "left")
        .select("doc_id", "key", "candidates", item_words(F.col("text")).alias("words"))
        .select(
            "doc_id",
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.array_sort(
                F.filter(
                    F.coalesce("candidates", F.array()),
                    lambda c: F.slice("words", c["start"] + 1, c["size"]) == c["window"],
                )
            ).alias("hits"),
        )
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(h["start"] + h["size"] - F.greatest(h["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(h["start"] + h["size"], a["end"]).alias("end"),
        ),
    )["n"]
    return checked.select(
        "doc_id",
        "key",
        "n_words",
        covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of the benchmark, and the items they come from."""
    found = contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
