"""Incremental loads driven by a stream of listing rows.

Listing runs drop their rows as Parquet files into a landing folder. A
Structured Streaming query reads that folder (oldest files first) and, for
each micro-batch, records the new rows in a ``listing_seen`` table (filed by
a hash bucket of their exposure) and then runs the batch load for the
exposures the micro-batch touched, over the rows seen so far in their
buckets. The load's own anti-join against the target table makes it
incremental: only exposures (or products) that are new in the target are
read and parsed.

There is no watermark: a file that arrives months after its night is loaded
like any other. Exactly-once comes from two things: the seen rows of a
micro-batch are written to a folder named by its batch id (a replayed batch
overwrites its own folder), and the loads add only keys the target table
lacks. A stop and restart from the checkpoint therefore changes nothing.

When a better copy of an exposure arrives after a worse one was loaded (a
lower-ranked root, say), the exposure is reloaded from the better copy, so
the drained table equals a single batch load over the whole listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ledger, reconcile
from ..functions.paths import raw_exposure_columns
from ..operators.inventory import raw_exposure_files
from ..operators.tables import TableStore
from ..plans import loads
from ..schemas import EXPOSURE, LEDGER

# Columns of a listing row as the landing folder holds them.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("is_link", T.BooleanType()),
        T.StructField("target_exists", T.BooleanType()),
        T.StructField("root_rank", T.IntegerType()),
        T.StructField("tree", T.StringType()),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)

SEEN = "listing_seen"

# Seen listing rows are filed under a hash bucket of their exposure, so a
# micro-batch reads back only the buckets of the exposures it touched.
N_BUCKETS = 256


def listing_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of listing rows, oldest files first."""
    return (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _bucket(expnum: Column) -> Column:
    return F.pmod(F.xxhash64(expnum), F.lit(N_BUCKETS)).cast("int")


def _record(store: TableStore, batch: DataFrame, batch_id: int, expnum: Column) -> None:
    """Write a micro-batch's rows under its batch id (a replay overwrites its own folder)."""
    rows = batch.withColumn("bucket", _bucket(expnum))
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{store.root}/{SEEN}/batch_id={batch_id}")


def _seen(store: TableStore, expnums: DataFrame) -> DataFrame:
    """Every listing row seen so far in the buckets of ``expnums``.

    The bucket numbers (at most :data:`N_BUCKETS` small integers) are fetched
    to the driver so the read prunes the other buckets' folders.
    """
    buckets = sorted(r[0] for r in expnums.select(_bucket(F.col("expnum"))).distinct().collect())
    schema = T.StructType(LISTING_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType()),
                                                    T.StructField("bucket", T.IntegerType())])
    seen = store.spark.read.schema(schema).parquet(f"{store.root}/{SEEN}")
    return seen.where(F.col("bucket").isin(*buckets)).select(*LISTING_SCHEMA.names)


def _raw_expnum() -> Column:
    return raw_exposure_columns(F.col("path"))["expnum"]


def _product_expnum() -> Column:
    folder = F.when(F.col("is_dir"), F.col("path")).otherwise(F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    return F.when(F.col("tree") == "product", F.regexp_extract(folder, r"/\d*00/(\d+)$", 1).try_cast("bigint"))


def _product_expnums(batch: DataFrame) -> DataFrame:
    """Exposures whose product directory gained an entry in this micro-batch."""
    return batch.select(_product_expnum().alias("expnum")).where(F.col("expnum").isNotNull()).distinct()


def drained(stream: DataFrame, checkpoint: str, handle, output_mode: str = "append") -> None:
    """Runs a stream over all that has arrived, a micro-batch at a time, and waits for its end."""
    query = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_exposures(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    raw_headers: DataFrame,
    log: DataFrame,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Drain the landing folder into the exposure table of ``store``; returns the table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _record(store, batch, batch_id, _raw_expnum())
        touched = store.create("_touched", raw_exposure_files(batch, "raw").select("expnum").distinct())
        seen = _seen(store, touched)
        if store.exists(EXPOSURE.name):
            chosen = reconcile.choose_local_copies(seen, log, touched)
            current = store.read(EXPOSURE.name, EXPOSURE)
            # A loaded exposure goes if its copy is no longer usable, or if another copy is now preferred.
            loaded = current.select("expnum", "filepath").join(touched, "expnum", "left_semi")
            changed = loaded.join(chosen.select("expnum", "path"), "expnum", "left")
            changed = changed.where(~F.col("filepath").eqNullSafe(F.col("path"))).select("expnum")
            if not changed.isEmpty():
                store.replace(EXPOSURE.name, loads.tables.delete_by_key(current, changed, "expnum"))
        loads.load_exposures(store, seen, raw_headers, log, expnums=touched)

    drained(listing_stream(spark, landing, files_per_batch), checkpoint, handle)
    return store.read(EXPOSURE.name, EXPOSURE)


def ingest_ledger(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    jobs: DataFrame,
    exposures: DataFrame,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Drain the landing folder into the ledger of ``store``; returns the ledger.

    A finished job's products are registered once its preferred product
    directory has been seen; products of that directory arriving later are
    registered by a later micro-batch, and a directory of a better-ranked
    root arriving later takes over the exposure, as in a batch run over the
    whole listing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _record(store, batch, batch_id, _product_expnum())
        touched = store.create("_touched", _product_expnums(batch))
        seen = _seen(store, touched)
        work = ledger.completed_jobs(jobs).join(touched, "expnum", "left_semi")
        rows, _ = ledger.register_products(seen, work)
        rows = loads.tables.band_backfill(rows, exposures)
        if store.exists(LEDGER.name):
            current = store.read(LEDGER.name, LEDGER)
            # A touched exposure is registered anew if a file of it moved to another directory or is gone.
            registered = current.join(touched, "expnum", "left_semi")
            stale = registered.join(rows.select("filename", "path"), ["filename", "path"], "left_anti").select("expnum").distinct()
            stale = store.create("_stale", stale)
            if not stale.isEmpty():
                store.replace(LEDGER.name, loads.tables.delete_by_key(current, stale, "expnum"))
            rows = rows.join(store.read(LEDGER.name, LEDGER).select("filename"), "filename", "left_anti")
        loads.conform_and_append(store, LEDGER, rows)

    drained(listing_stream(spark, landing, files_per_batch), checkpoint, handle)
    return store.read(LEDGER.name, LEDGER)
