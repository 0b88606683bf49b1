"""What the archive holds, derived from a file listing.

A listing has one row per directory entry seen by a listing run:
``(path, length, is_dir, is_link, target_exists, root_rank, tree, modified)``.
Listing runs overlap, so rows repeat; every operator here is insensitive to
that. "First per key" choices are ``groupBy`` + ``min(struct)``, which combine
map-side, so a key with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import (
    base_name,
    parent_dir,
    product_name_pattern,
    raw_exposure_columns,
    raw_path_columns,
)


def files_of_tree(listing: DataFrame, *trees: str) -> DataFrame:
    return listing.where(~F.col("is_dir") & F.col("tree").isin(*trees))


def raw_path_keys(listing: DataFrame, trees: tuple[str, ...] = ("raw", "mirror")) -> DataFrame:
    """``(path, expnum, nite, error, warning)`` for each file row of the raw trees."""
    cols = raw_path_columns(F.col("path"))
    return files_of_tree(listing, *trees).select("path", *[v.alias(k) for k, v in cols.items()])


def raw_inventory(listing: DataFrame) -> DataFrame:
    """``(filename, nite, expnum)``: one row per distinct raw file whose path parses cleanly.

    Copies in several roots and both layouts (``<nite>/`` and ``<nite>/src/``)
    are all kept.
    """
    keys = raw_path_keys(listing, ("raw",))
    return (
        keys.where(F.col("error").isNull())
        .select(F.col("path").alias("filename"), "nite", "expnum")
        .distinct()
    )


def raw_exposure_files(listing: DataFrame, tree: str = "raw") -> DataFrame:
    """Strictly named raw exposure files of a tree with their keys.

    Columns: the listing's, plus ``name``, ``expnum``, ``nite`` (of the
    directory) and ``in_src``. Repeated listing rows are collapsed.
    """
    cols = raw_exposure_columns(F.col("path"))
    files = files_of_tree(listing, tree).where(F.col("path").rlike(r"/DECam_\d+\.fits(\.fz)?$"))
    files = latest_state(files).select(
        "path", "length", "is_link", "target_exists", "root_rank",
        base_name(F.col("path")).alias("name"),
        *[v.alias(k) for k, v in cols.items()],
    )
    return files.where(F.col("expnum").isNotNull() & F.col("nite").isNotNull())


def listing_order() -> Column:
    """Orders the listing rows of a path; the greatest is its state."""
    return F.struct(
        F.col("modified"),
        F.coalesce(F.col("length"), F.lit(-1)),
        ~F.col("is_link"),
        F.col("target_exists"),
        -F.col("root_rank"),
        F.col("tree"),
    )


def latest_state(files: DataFrame) -> DataFrame:
    """One row per path: its most recent listing observation.

    Listing runs overlap and a file can change between them, so a path may be
    listed with different sizes. The latest ``modified`` wins; on a tie a
    known size beats an unknown one, then the larger size. ``max_by`` in a
    ``groupBy`` combines map-side, so a path listed very often never sits
    whole in one task.
    """
    cols = [c for c in files.columns if c != "path"]
    best = files.groupBy("path").agg(F.max_by(F.struct(*cols), listing_order()).alias("_s"))
    return best.select("path", "_s.*")


def night_inventory(listing: DataFrame) -> DataFrame:
    """``(nite, n_roots)``: distinct night directories of the raw tree and how many roots hold each."""
    dirs = listing.where(F.col("is_dir") & (F.col("tree") == "raw"))
    name = base_name(F.col("path"))
    root = parent_dir(F.col("path"))
    nights = dirs.where(name.rlike(r"^\d{8}$") & ~base_name(root).rlike(r"^(\d{8}|src)$"))
    return nights.groupBy(name.cast("int").alias("nite")).agg(F.countDistinct(root).alias("n_roots"))


def product_dirs(listing: DataFrame) -> DataFrame:
    """Product directories ``<root>/<digits ending 00>/<expnum>`` with ``expnum`` and ``root_rank``."""
    pattern = r"^.*/\d*00/(\d+)$"
    dirs = listing.where(F.col("is_dir") & (F.col("tree") == "product") & F.col("path").rlike(pattern))
    return dirs.select(
        F.regexp_extract("path", pattern, 1).try_cast("bigint").alias("expnum"),
        "path",
        "root_rank",
    ).where(F.col("expnum").isNotNull())


def preferred_product_dir(listing: DataFrame) -> DataFrame:
    """``(expnum, path, root_rank)``: one directory per exposure, lowest root rank then path."""
    best = product_dirs(listing).groupBy("expnum").agg(F.min(F.struct("root_rank", "path")).alias("best"))
    return best.select("expnum", F.col("best.path").alias("path"), F.col("best.root_rank").alias("root_rank"))


def files_in_preferred_dirs(listing: DataFrame, pattern: str) -> DataFrame:
    """``(expnum, path)``: distinct product files matching ``pattern`` inside each preferred directory."""
    dirs = preferred_product_dir(listing).select("expnum", F.col("path").alias("dir"))
    files = files_of_tree(listing, "product").select(
        "path", parent_dir(F.col("path")).alias("dir"), base_name(F.col("path")).alias("name")
    ).where(F.col("name").rlike(pattern))
    return files.join(dirs, "dir").select("expnum", "path").distinct()


def product_inventory(listing: DataFrame, filetype: str, expnums: DataFrame | None = None) -> DataFrame:
    """``(expnum, path, missing)``: files of one product type in each exposure's preferred directory.

    With ``expnums`` (a DataFrame with an ``expnum`` column) only those
    exposures are listed, and requested exposures with no product directory
    appear once with a null path and ``missing`` true.
    """
    found = files_in_preferred_dirs(listing, product_name_pattern(filetype))
    if expnums is None:
        return found.withColumn("missing", F.lit(False))
    wanted = expnums.select(F.col("expnum").cast("bigint")).distinct()
    present = found.join(wanted, "expnum", "left_semi").withColumn("missing", F.lit(False))
    with_dir = preferred_product_dir(listing).select("expnum")
    absent = wanted.join(with_dir, "expnum", "left_anti").select(
        "expnum", F.lit(None).cast("string").alias("path"), F.lit(True).alias("missing")
    )
    return present.unionByName(absent)


def product_union(listing: DataFrame) -> DataFrame:
    """``(path)``: distinct union of image and catalog, PSF model and zeropoint files."""
    images = files_in_preferred_dirs(listing, product_name_pattern("immask"))
    catalogs = files_in_preferred_dirs(listing, product_name_pattern("fullcat"))
    psf = files_in_preferred_dirs(listing, product_name_pattern("psfex"))
    zps = files_in_preferred_dirs(listing, product_name_pattern("allzp"))
    return images.select("path").union(catalogs.select("path")).union(psf.select("path")).union(zps.select("path")).distinct()


def unloaded_exposures(expnums: DataFrame, exposure_table: DataFrame) -> DataFrame:
    """``(expnum)``: distinct exposures not yet in the exposure table."""
    wanted = expnums.select(F.col("expnum").cast("bigint")).where(F.col("expnum").isNotNull()).distinct()
    have = exposure_table.select(F.col("expnum").cast("bigint"))
    return wanted.join(have, "expnum", "left_anti")
