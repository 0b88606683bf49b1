"""The live state of raw files, kept by a stream of listing rows.

A streaming aggregation keeps the latest row of each path in Spark's state
store. A micro-batch brings only the paths that it changed out of the state and
files them under its number, so no earlier listing row is read again, and a
batch that is repeated after a failure overwrites its own rows. There is no
watermark: a row counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import raw_path_columns
from ..operators.inventory import files_of_tree, listing_order
from .ingest import drained, listing_stream

STATE_COLUMNS = ("length", "is_link", "target_exists", "root_rank", "tree", "modified")


def nightly_status(files: DataFrame) -> DataFrame:
    """Per night: raw files, usable ones, their exposures and bytes. ``files`` has one row per path.

    A file is usable when it exists and isn't empty.
    """
    usable = F.coalesce(F.col("target_exists") & (F.col("length") > 0), F.lit(False))
    keyed = files.withColumns(raw_path_columns(F.col("path"))).where("error is null")
    return keyed.groupBy("nite").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(usable.cast("long")).alias("n_usable"),
        F.count_distinct(F.when(usable, F.col("expnum"))).alias("n_exposures"),
        F.sum(F.when(usable, F.col("length")).otherwise(0)).alias("bytes"),
    )


def live_raw_status(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Drains the landing folder into the state of each raw file; returns the state of each night.

    ``table`` is the folder of the changes that micro-batches write. Running
    again with the same folders goes on where the last run ended.
    """
    files = files_of_tree(listing_stream(spark, landing, files_per_batch), "raw")
    latest = files.groupBy("path").agg(F.max(F.struct(listing_order().alias("order"), *STATE_COLUMNS)).alias("row"))

    def record(changed: DataFrame, batch_id: int) -> None:
        changed.select("path", "row.*").drop("order").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    drained(latest, checkpoint, record, output_mode="update")
    changes = spark.read.parquet(table)
    now = changes.groupBy("path").agg(F.max_by(F.struct(*STATE_COLUMNS), "batch_id").alias("row"))
    return nightly_status(now.select("path", "row.*"))
