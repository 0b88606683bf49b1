"""Reading the archive's input tables from a folder of Parquet files.

The folder holds one ``<name>.parquet`` per table. Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Tables an archive folder holds.
ARCHIVE_TABLES = (
    "file_listing",
    "file_checksums",
    "raw_headers",
    "remote_inventory",
    "legacy_inventory",
    "observing_log",
    "proc_jobs",
    "qa_summary",
    "image_headers",
    "zeropoint_rows",
    "catalog_headers",
    "catalog_objects",
    "id_lists",
)


class ScanResult(NamedTuple):
    """Rows a job produced, and the rows it set aside with a reason."""

    rows: DataFrame
    errors: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the archive folder ``root``."""
    return spark.read.parquet(table_path(root, name))
