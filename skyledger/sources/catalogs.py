"""Object catalogs: detections joined to the header embedded in their catalog.

Detections are by far the largest input and one crowded field can hold a large
share of them, so the header side is reduced to one small row per catalog
before the join. Spark then broadcasts it when its measured size allows, and
otherwise runs a sort-merge join whose skewed partitions adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cards import header_map, keyword_value
from .archive import ScanResult

# Columns that identify a detection and its position.
OBJECT_KEY_COLUMNS = ("catalog", "number", "alphawin_j2000", "deltawin_j2000", "flux_aper", "fluxerr_aper")


def catalog_header_maps(catalog_headers: DataFrame) -> DataFrame:
    """``(catalog, header)``; cards that start with a blank keyword and ``=`` are dropped."""
    return catalog_headers.select(
        F.col("path").alias("catalog"),
        header_map(F.col("cards"), drop_blank_eq=True).alias("header"),
    )


def object_catalog_scan(catalog_objects: DataFrame, catalog_headers: DataFrame) -> ScanResult:
    """Every detection with its catalog's header map.

    ``errors`` lists catalogs whose detections have no header row, with the
    number of detections set aside.
    """
    headers = catalog_header_maps(catalog_headers)
    joined = catalog_objects.join(headers, "catalog", "left")
    rows = joined.where(F.col("header").isNotNull())
    errors = (
        joined.where(F.col("header").isNull())
        .groupBy("catalog")
        .agg(F.count(F.lit(1)).alias("n_objects"))
        .withColumn("error", F.lit("catalog has no header"))
    )
    return ScanResult(rows, errors)


# Header keywords an object row takes from its catalog's header.
CATALOG_KEYWORDS = ("EXPNUM", "CCDNUM", "NITE", "BAND")


def catalog_keys(catalog_headers: DataFrame) -> DataFrame:
    """``(catalog, hdr_expnum, hdr_ccdnum, hdr_nite, hdr_band)``: the header values objects need, as text.

    Each keyword is read from its own cards (the last one wins), without
    building the whole keyword map.
    """
    cards = F.col("cards")
    return catalog_headers.select(
        F.col("path").alias("catalog"),
        *[keyword_value(cards, k).alias(f"hdr_{k.lower()}") for k in CATALOG_KEYWORDS],
    )


def objects_with_keys(catalog_objects: DataFrame, catalog_headers: DataFrame) -> ScanResult:
    """Detections with their catalog's header values; detections of catalogs without a header to ``errors``.

    The header side is reduced to four short values per catalog before the
    join, so no detection row carries a whole header. The join is on the
    catalog; a crowded catalog's partition is split by adaptive execution's
    skew handling, with the small header side replicated to the pieces.
    """
    keys = catalog_keys(catalog_headers).withColumn("_has_header", F.lit(True))
    joined = catalog_objects.join(keys, "catalog", "left")
    rows = joined.where(F.col("_has_header").isNotNull()).drop("_has_header")
    errors = (
        joined.where(F.col("_has_header").isNull())
        .groupBy("catalog")
        .agg(F.count(F.lit(1)).alias("n_objects"))
        .withColumn("error", F.lit("catalog has no header"))
    )
    return ScanResult(rows, errors)
