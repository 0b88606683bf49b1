"""Id lists: exposures never to fetch again, proposals of the survey programs.

The lists are text files with ``#`` comments (whole-line or trailing), blank
lines and padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .archive import ScanResult

# Lists whose entries are exposure numbers; other lists keep their text.
NUMERIC_LISTS = ("blocklist",)


def clean_id_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines without comments and padding; empty results dropped."""
    text = F.regexp_replace(F.col(line_col), r"^\s+|\s*(#.*)?$", "")
    return lines.withColumn("value", text).where(F.col("value") != "")


def id_list_scan(lines: DataFrame, list_name: str, numeric: bool | None = None) -> ScanResult:
    """Distinct entries of one list: ``(value, id)``; unparseable lines to ``errors``.

    ``lines`` has ``list_name`` and ``line`` columns. Entries of numeric lists
    must be digits (leading zeros allowed) and become ``id``; other lists keep
    their text with a null ``id``.
    """
    numeric = list_name in NUMERIC_LISTS if numeric is None else numeric
    picked = clean_id_lines(lines.where(F.col("list_name") == list_name))
    if numeric:
        ok = F.col("value").rlike(r"^\d+$")
        parsed = picked.withColumn("id", F.when(ok, F.col("value").try_cast("bigint")))
        rows = parsed.where(F.col("id").isNotNull()).select("value", "id").distinct()
        bad = parsed.where(F.col("id").isNull())
    else:
        rows = picked.select("value", F.lit(None).cast("bigint").alias("id")).distinct()
        bad = picked.where(F.lit(False))
    cols = [c for c in ("line_no", "line") if c in lines.columns]
    errors = bad.select(*cols, F.lit("not a numeric id").alias("error"))
    return ScanResult(rows, errors)


def read_id_list_text(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Lines of an id list text file in the ``(list_name, line)`` layout."""
    return spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value").alias("line"))


def blocked_ids(lines: DataFrame) -> DataFrame:
    """Exposure numbers of the block list, one row each.

    No broadcast hint: adaptive execution broadcasts the list at run time
    when its measured size is under the threshold, and shuffles otherwise.
    """
    return id_list_scan(lines, "blocklist").rows.select(F.col("id").alias("expnum")).distinct()
