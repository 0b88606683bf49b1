"""The ledger of processed products and the work lists derived from it.

The ledger has one row per product file name: ``(filename, path, compression,
expnum, ccdnum, band, reqnum, attnum, filetype, status)``. Work lists are
anti-joins against the tables the products are loaded into, placed before any
file is opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import base_name, product_columns
from .inventory import files_in_preferred_dirs, files_of_tree

PRODUCT_TYPES = ("immask", "fullcat", "psfex", "allzp")

# Any of the four product types, anchored.
PRODUCT_FILE_PATTERN = (
    r"^(D\d{8}_.*_immask\.fits\.fz|D\d{8}_.*_fullcat\.fits|D\d{8}_.*_sextractorPSFEX\.psf|Merg_allZP_D\d{8}_.*\.csv)$"
)


def completed_jobs(jobs: DataFrame, done_only: bool = True) -> DataFrame:
    """``(expnum)``: distinct exposure numbers of processing jobs, only finished ones by default.

    Job ids are trimmed and read as numbers; other ids are dropped. Status
    must be exactly ``done``.
    """
    picked = jobs.where(F.col("status") == "done") if done_only else jobs
    ids = F.trim(F.col("jobid"))
    return picked.select(F.when(ids.rlike(r"^\d+$"), ids.try_cast("bigint")).alias("expnum")).where(
        F.col("expnum").isNotNull()
    ).distinct()


def classify_products(files: DataFrame) -> DataFrame:
    """Ledger fields of product file paths (column ``path``), plus ``error``."""
    cols = product_columns(F.col("path"))
    return files.select(*[v.alias(k) for k, v in cols.items()])


def product_classify(listing: DataFrame) -> DataFrame:
    """The ledger fields of every product file in a listing, with ``error`` for bad names."""
    return classify_products(files_of_tree(listing, "product").select("path"))


def processed_rows(parsed: DataFrame) -> DataFrame:
    """Ledger rows in status ``processed`` of classified products, one per file name; bad names are left out."""
    good = parsed.where(F.col("error").isNull())
    return good.groupBy("filename").agg(
        F.min(F.struct("path", "compression", "expnum", "ccdnum", "band", "reqnum", "attnum", "filetype")).alias("_r")
    ).select(
        "filename", "_r.path", "_r.compression", "_r.expnum", "_r.ccdnum", "_r.band", "_r.reqnum", "_r.attnum",
        "_r.filetype", F.lit("processed").alias("status"),
    )


def register_products(listing: DataFrame, expnums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows for the products of ``expnums`` in their preferred directories, and rejects.

    Returns ``(rows, rejects)``; rows have status ``processed``, one per file
    name. A name that fails to parse goes to rejects with its reason.
    """
    files = files_in_preferred_dirs(listing, PRODUCT_FILE_PATTERN).join(
        expnums.select(F.col("expnum").cast("bigint")).distinct(), "expnum", "left_semi"
    )
    parsed = classify_products(files.select("path"))
    rows = processed_rows(parsed)
    rejects = parsed.where(F.col("error").isNotNull()).select("path", "filename", F.col("error").alias("reason"))
    return rows, rejects


def file_path(path: Column, filename: Column, compression: Column) -> Column:
    """``path/filename`` plus the compression suffix (empty adds nothing)."""
    return F.concat(path, F.lit("/"), filename, F.coalesce(compression, F.lit("")))


def ledger_paths(ledger: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Ledger rows with ``filepath`` and ``name_with_compression``, optionally filtered."""
    out = ledger.withColumns(
        {
            "filepath": file_path(F.col("path"), F.col("filename"), F.col("compression")),
            "name_with_compression": F.concat(F.col("filename"), F.coalesce(F.col("compression"), F.lit(""))),
        }
    )
    if predicate is not None:
        out = out.where(predicate)
    return out


def products_for_exposures(ledger: DataFrame, expnums: DataFrame | None = None, filetype: str | None = None) -> DataFrame:
    """``(expnum, filename, filepath)`` of ledger files of the listed exposures and type.

    No list (or an empty one) means every exposure.
    """
    out = ledger_paths(ledger)
    if filetype is not None:
        if filetype not in PRODUCT_TYPES:
            raise ValueError(f"unknown product type {filetype!r}")
        out = out.where(F.col("filetype") == filetype)
    if expnums is not None and not expnums.isEmpty():
        out = out.join(expnums.select(F.col("expnum").cast("bigint")).distinct(), "expnum", "left_semi")
    return out.select("expnum", "filename", "filepath")


def pending_products(ledger: DataFrame, images: DataFrame, zeropoints: DataFrame) -> DataFrame:
    """Ledger ``immask`` files absent from the image table and ``allzp`` files absent from zeropoints."""
    paths = ledger_paths(ledger)
    images_left = paths.where(F.col("filetype") == "immask").join(
        images.select("filename").distinct(), "filename", "left_anti"
    )
    zps_left = paths.where(F.col("filetype") == "allzp").join(
        zeropoints.select("filename").distinct(), "filename", "left_anti"
    )
    return images_left.unionByName(zps_left).select("filename", "filetype", "filepath", "expnum")


def unarchived_jobs(completed: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(expnum)``: finished jobs with no ledger row at all."""
    return completed.select("expnum").distinct().join(ledger.select("expnum").distinct(), "expnum", "left_anti")


def already_loaded(candidates: DataFrame, table: DataFrame, key: str = "filename") -> DataFrame:
    """Distinct candidate names present in ``table`` (a semi-join, so repeats in the table are harmless)."""
    return candidates.select(key).distinct().join(table.select(key), key, "left_semi")


def processing_backlog(completed: DataFrame, unarchived: DataFrame, pending: DataFrame) -> DataFrame:
    """Per finished exposure with any backlog: unregistered, images and zeropoints pending."""
    counts = pending.groupBy("expnum").agg(
        F.sum(F.when(F.col("filetype") == "immask", 1).otherwise(0)).cast("bigint").alias("n_images_pending"),
        F.sum(F.when(F.col("filetype") == "allzp", 1).otherwise(0)).cast("bigint").alias("n_zeropoints_pending"),
    )
    flags = unarchived.select("expnum").distinct().withColumn("unregistered", F.lit(True))
    out = completed.select("expnum").distinct().join(flags, "expnum", "left").join(counts, "expnum", "left")
    out = out.select(
        "expnum",
        F.coalesce("unregistered", F.lit(False)).alias("unregistered"),
        F.coalesce("n_images_pending", F.lit(0)).cast("bigint").alias("n_images_pending"),
        F.coalesce("n_zeropoints_pending", F.lit(0)).cast("bigint").alias("n_zeropoints_pending"),
    )
    return out.where(F.col("unregistered") | (F.col("n_images_pending") > 0) | (F.col("n_zeropoints_pending") > 0))


def catalog_object_counts(catalog_objects: DataFrame, catalog_headers: DataFrame) -> DataFrame:
    """Per catalog: its header's ``EXPNUM``, detections, bad detections and whether it would load.

    Detections are counted per catalog map-side before anything is joined,
    so the join sees one row per catalog on both sides.
    """
    from ..sources.catalogs import catalog_keys
    from .enrich import catalog_verdicts

    counts = catalog_verdicts(catalog_objects, ("flux_aper",))
    headers = catalog_keys(catalog_headers).select(
        "catalog",
        F.trim(F.col("hdr_expnum")).try_cast("bigint").alias("expnum"),
        F.lit(True).alias("_has_header"),
    )
    out = counts.join(headers, "catalog", "left")
    return out.select(
        "catalog",
        "expnum",
        "n_objects",
        "n_bad",
        ((F.col("n_bad") == 0) & F.col("_has_header").isNotNull()).alias("loadable"),
    )


def product_names(listing: DataFrame, filetype: str) -> DataFrame:
    """``(filename)``: base names without ``.fz`` of one product type anywhere in the listing."""
    from ..functions.paths import product_name_pattern, strip_fz

    names = files_of_tree(listing, "product").select(base_name(F.col("path")).alias("name"))
    return names.where(F.col("name").rlike(product_name_pattern(filetype))).select(strip_fz(F.col("name")).alias("filename")).distinct()
