"""How text filters overlap, whatever their order.

Words are counted in a sparse document-term matrix. Every batch of documents
becomes a shard in compressed sparse row (CSR) form with a vocabulary of its
own; one global dictionary then gives each word the same number in all shards.
Row sums are word counts, and the nonzero entries of a row its distinct words.
Each document is reduced to the set of filters it fails, and these sets are
counted; every order of the filters follows from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.text import broadcast_up_to, share_package, table, written

# Bytes of text in a shard; only a longer single text exceeds them.
SHARD_BYTES = 16_000_000

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKED_UP, COPIED = (1 << k for k in range(len(FILTERS)))


def shard(rows: pa.RecordBatch, texts: pa.Array, most_bytes: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """CSR shards of a batch of texts: ``rows`` as they are, row bounds, columns, counts and the shard's own words.

    Bounds, columns and counts are the bytes of 32-bit integers, which Spark stores whole.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // most_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        n = int(end - start)
        split = pc.ascii_split_whitespace(texts.slice(start, n))
        row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False))
        words = split.flatten()
        filled = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
        coded = words.filter(filled).dictionary_encode()
        row = row[filled.to_numpy(zero_copy_only=False)]
        size = max(len(coded.dictionary), 1)
        entries, counts = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(entries // size, minlength=n))])
        part = pa.StructArray.from_arrays(rows.slice(start, n).columns, rows.schema.names)
        values = [
            pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), part),
            *(pa.array([a.astype(np.int32).tobytes()], pa.binary()) for a in (bounds, entries % size, counts)),
            pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary.cast(pa.binary())),
        ]
        yield pa.RecordBatch.from_arrays(values, ["rows", "bounds", "columns", "counts", "words"])


def lists(**elements: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, T.ArrayType(of)) for name, of in elements.items()]


def term_matrix(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` in shards, and its dictionary.

    The matrix has a row per shard: ``rows`` (all other columns of ``docs``, in
    order), ``bounds``, ``columns``, ``counts`` and ``sums``: row ``i`` has
    ``counts[k]`` of the word ``columns[k]`` for ``k`` from ``bounds[i]`` to
    ``bounds[i + 1]``, and ``sums[i]`` words in all. The dictionary has ``word`` (UTF-8 bytes) and ``column``.

    Words are what ASCII white space separates, in the case they have. Null and
    blank texts have an empty row; rows that repeat have a row each. An empty
    table has no shard.
    """
    share_package(docs.sparkSession)
    others = docs.drop(text)
    integer, long = T.IntegerType(), T.LongType()
    packed = [T.StructField(name, T.BinaryType()) for name in ("bounds", "columns", "counts")]
    form = [*lists(rows=others.schema), *packed, *lists(words=T.BinaryType())]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *names, body = batch.schema.names
            yield from shard(batch.select(names), batch.column(body), shard_bytes)

    texts = docs.select(*others.columns, F.col(text).cast("string").alias("_body"))
    local = written(texts.mapInArrow(shards, T.StructType(form)).withColumn("shard", F.monotonically_increasing_id()))
    words = local.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = written(words.select("word").distinct().withColumn("column", F.monotonically_increasing_id()))
    names = words.join(dictionary, "word").groupBy("shard").agg(F.collect_list("place").alias("places"), F.collect_list("column").alias("names"))

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                places, names = (one.column(c).flatten().to_numpy() for c in ("places", "names"))
                bounds, columns, counts = (np.frombuffer(one.column(c)[0].as_py(), np.int32) for c in ("bounds", "columns", "counts"))
                known = np.empty(len(names), np.int64)
                known[places] = names
                sums = np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[bounds])
                arrays = (bounds, known[columns], counts, sums)
                values = [one.column("rows"), *(pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays)]
                yield pa.RecordBatch.from_arrays(values, ["rows", "bounds", "columns", "counts", "sums"])

    form = lists(rows=others.schema, bounds=integer, columns=long, counts=integer, sums=long)
    return local.drop("words").join(names, "shard", "left").mapInArrow(renamed, T.StructType(form)), dictionary


def word_counts(matrix: DataFrame) -> DataFrame:
    """The documents of the matrix with ``n_words``, their row sum, and ``n_distinct``, their nonzero entries."""
    nonzero = lambda k: (F.get("bounds", k + 1) - F.get("bounds", k)).cast("long")
    counted = F.transform("rows", lambda row, k: F.struct(row.alias("row"), F.get("sums", k).alias("n_words"), nonzero(k).alias("n_distinct")))
    return matrix.select(F.inline(counted)).select("row.*", "n_words", "n_distinct")


def filter_orders(spark: SparkSession) -> DataFrame:
    """What each step of each order does to a document that fails a given set of filters.

    One row per set (``fails``, a bit per filter), order and step: at most 32 x 120 x 5.
    """
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        for fails in range(1 << len(FILTERS)):
            gone = False
            for step, k in enumerate(order, 1):
                hit = bool(fails >> k & 1)
                rows.append((fails, name, step, 1 << k, int(not gone and not hit), int(hit and not gone), int(hit and gone)))
                gone = gone or hit
    return spark.createDataFrame(rows, "fails int, filter_order string, step int, filter int, kept long, removed long, redundant long")


def flag(failed: Column, bit: int) -> Column:
    return F.when(failed, bit).otherwise(0)


def failed_filters(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", part: str = "source",
    least_words: int = 200, least_distinct: int = 50, most_capitals: int = 2, signs: str = "#$%&*|",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Which filters each document fails: ``doc_id``, ``part`` and ``fails``, a bit per filter.

    A: fewer than ``least_words`` words. B: under ``least_distinct`` percent of
    the words are distinct. C: over ``most_capitals`` percent of the characters
    are A-Z. D: the text holds one of ``signs``. E: a smaller id has the same text.

    A null text is empty and a null part the empty string. Rows that repeat
    count each; none of them copies another, as their ids are equal. A null id
    is larger than all others. An empty table gives an empty result. Other
    columns are ignored, whatever their names.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    capitals = F.length(F.regexp_replace(body, "[^A-Z]+", ""))
    marked = body.rlike("[" + "".join(rf"\{sign}" for sign in signs) + "]")
    own = flag(100 * capitals > most_capitals * F.length(body), SHOUTING).bitwiseOR(flag(marked, MARKED_UP))
    read = docs.select(
        F.col(row_id).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        own.alias("own"),
        F.unhex(F.md5(body)).alias("digest"),
        F.col(text).alias("_body"),
    )
    matrix, _ = term_matrix(read, "_body", shard_bytes)
    # Written once: the search for copies and the verdicts both read these short rows.
    counted = written(word_counts(matrix))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    copied = counted.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    judged = counted.join(broadcast_up_to(copied, 500_000), "digest", "left")
    fails = (
        F.col("own")
        .bitwiseOR(flag(F.col("n_words") < least_words, SHORT))
        .bitwiseOR(flag(100 * F.col("n_distinct") < least_distinct * F.col("n_words"), REPETITIVE))
        .bitwiseOR(flag(F.coalesce(order > F.col("first"), F.lit(False)), COPIED))
    )
    return judged.select("doc_id", "part", fails.cast("int").alias("fails"))


def order_audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``failed`` is the result of :func:`failed_filters`; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. A document with several labels is
    good, or toxic, if one of them says so; one without is neither.
    """
    spark = failed.sparkSession
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    sets = written(
        failed.join(marks, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    steps = sets.join(F.broadcast(filter_orders(spark)), "fails")  # at most 19,200 rows
    total = lambda value: F.sum(value).cast("long")
    audit = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.col("n") * F.col("kept")).alias("kept"),
        total(F.col("n") * F.col("removed")).alias("removed"),
        total(F.col("n") * F.col("redundant")).alias("redundant"),
        total(F.when(F.col("fails") == F.col("filter"), F.col("n")).otherwise(0)).alias("unique_fails"),
        total(F.col("good") * F.col("removed")).alias("good_lost"),
        total(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
    )
    shares = steps.groupBy("part", "filter").agg(total(F.col("n") * F.col("removed")).alias("shapley"))
    return audit.join(shares, ["part", "filter"]).drop("filter")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all orders of the five filters over every document, per source."""
    return order_audit(failed_filters(table(spark, folder, "documents")), table(spark, folder, "labels"))
