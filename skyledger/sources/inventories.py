"""Archive inventories: the remote archive's search results and the legacy service.

Both are read from saved snapshots and normalised to the same keys: ``expnum``
from the original raw file name and ``nite`` from the archive's calendar date.
Snapshots can be written back as Parquet or CSV for later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nights import assign_night_column, nite_from_date
from ..functions.paths import base_name, expnum_from_fits_name

# Snapshot fields renamed on read: remote name to ours.
REMOTE_RENAMES = {"ra_min": "ra", "dec_min": "dec", "ifilter": "filter"}

REMOTE_COLUMNS = (
    "md5sum", "expnum", "nite", "filter", "ra", "dec", "exposure", "proc_type", "obs_type",
    "proposal", "release_date", "caldat", "filesize", "instrument", "original_filename",
)

EXPORT_FORMATS = ("parquet", "csv")


def remote_inventory_scan(remote: DataFrame) -> DataFrame:
    """Normalise a remote inventory snapshot.

    ``ra_min``, ``dec_min`` and ``ifilter`` become ``ra``, ``dec`` and
    ``filter``; ``expnum`` comes from the original file name, ``nite`` from
    ``caldat``; a NaN exposure time becomes null. A snapshot saved without the
    searched-only ``instrument`` field gets a null one.
    """
    df = remote.withColumnsRenamed({k: v for k, v in REMOTE_RENAMES.items() if k in remote.columns})
    if "instrument" not in df.columns:
        df = df.withColumn("instrument", F.lit(None).cast("string"))
    return df.select(
        "md5sum",
        expnum_from_fits_name(base_name(F.col("original_filename"))).alias("expnum"),
        nite_from_date(F.col("caldat")).alias("nite"),
        "filter",
        "ra",
        "dec",
        F.when(~F.isnan("exposure"), F.col("exposure")).alias("exposure"),
        "proc_type",
        "obs_type",
        "proposal",
        "release_date",
        "caldat",
        "filesize",
        "instrument",
        "original_filename",
    )


def read_remote_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A saved JSON response of the remote search: an array whose first record is metadata."""
    raw = spark.read.json(path, multiLine=True)
    if "md5sum" in raw.columns:
        return raw.where(F.col("md5sum").isNotNull())
    return raw


def legacy_inventory_scan(legacy: DataFrame, night_from: str = "start_date") -> DataFrame:
    """Normalise the legacy inventory: ``expnum`` from ``original_file``, ``nite`` by choice.

    ``night_from='start_date'`` takes the provider's night; ``'date_obs'``
    computes it from the observation time.
    """
    if night_from == "start_date":
        nite = nite_from_date(F.col("start_date"))
    elif night_from == "date_obs":
        nite = assign_night_column(F.col("date_obs"), legacy.schema["date_obs"].dataType)
    else:
        raise ValueError(f"night_from must be 'start_date' or 'date_obs', not {night_from!r}")
    extra = [c for c in legacy.columns if c not in ("archive_file", "md5sum", "release_date", "date_obs", "filesize")]
    return legacy.select(
        "archive_file",
        expnum_from_fits_name(base_name(F.col("original_file"))).alias("expnum"),
        nite.alias("nite"),
        "md5sum",
        "release_date",
        "date_obs",
        "filesize",
        *extra,
    )


# Keeps padding, empty strings apart from nulls, and quotes and line breaks inside values.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def inventory_export(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an inventory snapshot as Parquet or CSV (with a header). Other formats write nothing."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown snapshot format {fmt!r}; expected one of {EXPORT_FORMATS}")
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        writer.options(**CSV_OPTIONS).csv(path)


def read_inventory_export(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read back a snapshot written by :func:`inventory_export`."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
