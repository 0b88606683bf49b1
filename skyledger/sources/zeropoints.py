"""Merged zeropoint tables: many small CSV files read as one table.

Each exposure's calibration is a CSV file named ``Merg_allZP_D<expnum>_...``.
Files may order their columns differently, so columns are bound by the header
line of each file rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import base_name

# CSV header names and the typed columns they become.
ZEROPOINT_CSV_COLUMNS = {
    "FILENAME": ("filename", "string"),
    "EXPNUM": ("expnum", "bigint"),
    "CCDNUM": ("ccdnum", "int"),
    "NewZP": ("newzp", "double"),
    "NewZPrms": ("newzprms", "double"),
    "NewZPFlag": ("newzpflag", "int"),
}


def _nan_to_null(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c), c)


def zeropoint_scan(zeropoint_rows: DataFrame) -> DataFrame:
    """Rows of already-parsed zeropoint files, NaN values as null, repeats kept."""
    return zeropoint_rows.select(
        F.col("source_file").cast("string"),
        F.col("filename").cast("string"),
        F.col("expnum").cast("bigint"),
        F.col("ccdnum").cast("int"),
        _nan_to_null(F.col("newzp").cast("double")).alias("newzp"),
        _nan_to_null(F.col("newzprms").cast("double")).alias("newzprms"),
        F.col("newzpflag").cast("int"),
    )


def read_zeropoint_csvs(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read zeropoint CSV files, binding each file's columns by its own header line.

    Every file becomes one row of text (the files are small), its lines are
    split, and each field is looked up by name in that file's header. Files
    whose header lacks a required column yield nulls for it; files with no data
    lines yield nothing. Parsing stays in the JVM.
    """
    text = spark.read.text(paths, wholetext=True).select(
        base_name(F.col("_metadata.file_path")).alias("source_file"), F.col("value")
    )
    lines = text.select("source_file", F.split(F.col("value"), r"\r?\n").alias("lines"))
    lines = lines.select(
        "source_file",
        F.split(F.element_at("lines", 1), ",").alias("header"),
        F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"),
    ).where(F.trim(F.col("line")) != "")
    fields = F.split(F.col("line"), ",")
    out = [F.col("source_file")]
    for name, (column, dtype) in ZEROPOINT_CSV_COLUMNS.items():
        pos = F.array_position(F.transform("header", lambda h: F.trim(h)), name)
        raw = F.trim(F.try_element_at(fields, pos.cast("int")))
        value = F.when(pos > 0, raw).try_cast(dtype)
        if dtype == "double":
            value = _nan_to_null(value)
        out.append(value.alias(column))
    return lines.select(*out)
