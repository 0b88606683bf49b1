"""Reconciling local holdings with the remote archive, the mirror and the observing log.

Every operator is a composition of anti/semi/left joins on ``expnum`` and
``groupBy`` aggregates. "First row per key" is ``min(struct(...))`` in a
``groupBy``, which combines map-side, so a key repeated many times never
needs a window or a single task. Join strategies are left to adaptive
execution, which broadcasts a side only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nights import night_of, plain_night
from ..functions.paths import base_name, parent_dir, raw_target_path
from .inventory import raw_exposure_files

DEFAULT_REMOTE_BASE = "https://remote.example.org"
DEFAULT_MIRROR_BASE = "https://partner.example.org/raw"
DEFAULT_TARGET_ROOT = "/arch/vol03/raw"


def dedup_exposures(search: DataFrame, order_col: str = "md5sum") -> DataFrame:
    """One row per ``expnum``: the row first by ``order_col``, with ``n_rows`` its row count.

    All columns of the kept row are returned, each as ``min_by(column,
    order_col)``, so Catalyst drops the aggregates (and the scanned columns)
    a caller does not use. The aggregation is partial before the shuffle.
    Null ``expnum`` is dropped.
    """
    others = [c for c in search.columns if c not in ("expnum", order_col)]
    best = search.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(
        F.min(order_col).alias(order_col),
        *[F.min_by(c, order_col).alias(c) for c in others],
        F.count(F.lit(1)).alias("n_rows"),
    )
    return best.select("expnum", order_col, *others, "n_rows")


def duplicate_count(deduped: DataFrame) -> DataFrame:
    """One row: how many exposures had more than one inventory row."""
    return deduped.agg(F.sum(F.when(F.col("n_rows") > 1, 1).otherwise(0)).cast("bigint").alias("n_duplicated"))


def held_expnums(listing: DataFrame) -> DataFrame:
    """Distinct exposure numbers with a strictly named raw file in any root (empty files included)."""
    return raw_exposure_files(listing, "raw").select("expnum").distinct()


def missing_exposures(candidates: DataFrame, held: DataFrame, blocked: DataFrame) -> DataFrame:
    """Candidates (one row per ``expnum``) not held locally and not blocked."""
    out = candidates.join(held.select("expnum").distinct(), "expnum", "left_anti")
    return out.join(blocked.select("expnum").distinct(), "expnum", "left_anti")


def log_nights(log: DataFrame) -> DataFrame:
    """``(expnum, date, nite)`` per logged id: its earliest date and that date's plain night."""
    first = log.groupBy(F.col("id").cast("bigint").alias("expnum")).agg(F.min("date").alias("date"))
    return first.withColumn("nite", plain_night(F.col("date")))


def night_lookup(expnums: DataFrame, log: DataFrame) -> DataFrame:
    """``(expnum, date, nite, found, consistent)`` for each distinct requested exposure.

    ``nite`` uses the plain twelve-hour rule; ``consistent`` says whether the
    exact rule (midnight keeps its date) agrees, which fails only at exactly
    midnight. Unknown exposures have ``found`` false and null values.
    """
    wanted = expnums.select(F.col("expnum").cast("bigint")).where(F.col("expnum").isNotNull()).distinct()
    out = wanted.join(log_nights(log), "expnum", "left")
    return out.select(
        "expnum",
        "date",
        "nite",
        F.col("date").isNotNull().alias("found"),
        (F.col("nite") == night_of(F.col("date"))).alias("consistent"),
    )


def unique_match(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(expnum, status, md5sum)``: the single inventory row per request, or why there is none."""
    wanted = requests.select(F.col("expnum").cast("bigint")).where(F.col("expnum").isNotNull()).distinct()
    counts = inventory.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(
        F.count(F.lit(1)).alias("_n"), F.min("md5sum").alias("_md5")
    )
    out = wanted.join(counts, "expnum", "left")
    status = F.when(F.col("_n").isNull(), "missing").when(F.col("_n") == 1, "unique").otherwise("ambiguous")
    return out.select("expnum", status.alias("status"), F.when(F.col("_n") == 1, F.col("_md5")).alias("md5sum"))


def misfiled_exposures(listing: DataFrame, log: DataFrame, expnums: DataFrame | None = None) -> DataFrame:
    """Move plan for raw files whose night directory differs from the log's night.

    ``new_path`` keeps the root, the ``src/`` layer and the name and swaps in
    the log night. Exposures absent from the log are left out.
    """
    files = raw_exposure_files(listing, "raw")
    if expnums is not None:
        files = files.join(expnums.select(F.col("expnum").cast("bigint")).distinct(), "expnum", "left_semi")
    nights = log_nights(log).select("expnum", F.col("nite").alias("log_nite"))
    moved = files.join(nights, "expnum").where(F.col("nite") != F.col("log_nite"))
    layout = r"^(.*)/\d{8}/((?:src/)?)([^/]+)$"
    new_path = F.concat(
        F.regexp_extract("path", layout, 1),
        F.lit("/"),
        F.format_string("%08d", F.col("log_nite")),
        F.lit("/"),
        F.regexp_extract("path", layout, 2),
        F.regexp_extract("path", layout, 3),
    )
    return moved.select("path", "expnum", F.col("nite").alias("dir_nite"), "log_nite", new_path.alias("new_path"))


def raw_root(path_col: str = "path"):
    """Root of a raw file path: everything before its night directory."""
    return F.regexp_extract(F.col(path_col), r"^(.*)/\d{8}(?:/src)?/[^/]+$", 1)


def mirror_link_plan(listing: DataFrame, output_root: str) -> DataFrame:
    """Link plan for exposures in the mirror but absent from the local root ``output_root``.

    Grouped by night: when the output root has no directory for the night,
    one ``dir`` row links the mirror's night directory; otherwise one
    ``file`` row per missing exposure file.
    """
    root = output_root.rstrip("/")
    mirror = raw_exposure_files(listing, "mirror")
    local = raw_exposure_files(listing, "raw").where(raw_root() == F.lit(root))
    missing = mirror.join(local.select("expnum").distinct(), "expnum", "left_anti")

    night_dirs = listing.where(F.col("is_dir") & (F.col("tree") == "raw") & (parent_dir(F.col("path")) == F.lit(root)))
    dir_nites = night_dirs.select(base_name(F.col("path")).try_cast("int").alias("nite"))
    file_nites = local.select("nite")
    present = dir_nites.union(file_nites).where(F.col("nite").isNotNull()).distinct().withColumn("_has_dir", F.lit(True))

    per_night = missing.join(present, "nite", "left")
    no_dir = per_night.where(F.col("_has_dir").isNull())
    dir_rows = no_dir.groupBy("nite").agg(F.min("path").alias("_first")).select(
        "nite",
        F.lit("dir").alias("kind"),
        parent_dir(F.col("_first")).alias("source"),
        F.concat(F.lit(root + "/"), F.format_string("%08d", F.col("nite"))).alias("target"),
    )
    file_rows = per_night.where(F.col("_has_dir")).select(
        "nite",
        F.lit("file").alias("kind"),
        F.col("path").alias("source"),
        F.concat(F.lit(root + "/"), F.format_string("%08d", F.col("nite")), F.lit("/"), F.col("name")).alias("target"),
    )
    return dir_rows.unionByName(file_rows).distinct()


def usable(files: DataFrame) -> DataFrame:
    """Files that are real copies: not empty, not a broken link."""
    return files.where(
        F.coalesce(F.col("length") > 0, F.lit(False))
        & ~(F.col("is_link") & ~F.col("target_exists"))
    )


def _ranked_copies(files: DataFrame, wanted: DataFrame, tier: int, source: str) -> DataFrame:
    """Usable copies of wanted ``(expnum, nite)`` with their place in the preference order."""
    return usable(files).join(wanted, ["expnum", "nite"], "left_semi").select(
        "expnum",
        F.lit(tier).alias("_tier"),
        F.col("root_rank").alias("_rank"),
        F.col("in_src").cast("int").alias("_src"),
        F.col("path").alias("location"),
        F.lit(source).alias("source"),
    )


def first_per_expnum(candidates: DataFrame) -> DataFrame:
    """``(expnum, source, location)``: the first candidate of each exposure in preference order.

    ``min(struct)`` in a ``groupBy`` combines map-side, so an exposure with
    many copies never needs a window or one task holding all of them.
    """
    best = candidates.groupBy("expnum").agg(F.min(F.struct("_tier", "_rank", "_src", "location", "source")).alias("_b"))
    return best.select("expnum", F.col("_b.source").alias("source"), F.col("_b.location").alias("location"))


def wanted_exposures(log: DataFrame, expnums: DataFrame | None = None) -> DataFrame:
    """``(expnum, nite)``: logged exposures (optionally only ``expnums``) with their true night."""
    wanted = log_nights(log).select("expnum", "nite")
    if expnums is not None:
        wanted = wanted.join(expnums.select(F.col("expnum").cast("bigint")).distinct(), "expnum", "left_semi")
    return wanted


def choose_local_copies(listing: DataFrame, log: DataFrame, expnums: DataFrame | None = None) -> DataFrame:
    """``(expnum, nite, path)``: the local raw file each logged exposure is read from.

    Copies must lie under the exposure's true night; roots are taken in rank
    order and ``<nite>/`` before ``<nite>/src/``. Empty files and broken
    links are not copies.
    """
    wanted = wanted_exposures(log, expnums)
    local = _ranked_copies(raw_exposure_files(listing, "raw"), wanted, 1, "local")
    chosen = first_per_expnum(local)
    return chosen.join(wanted, "expnum").select("expnum", "nite", F.col("location").alias("path"))


def without_usable_copy(listing: DataFrame, chosen: DataFrame, expnums: DataFrame | None = None) -> DataFrame:
    """``(path, reason)``: one file of each exposure that is held locally but has no row in ``chosen``."""
    held = raw_exposure_files(listing, "raw").groupBy("expnum").agg(F.min("path").alias("path"))
    if expnums is not None:
        held = held.join(expnums, "expnum", "left_semi")
    return held.join(chosen.select("expnum"), "expnum", "left_anti").select(
        "path", F.lit("no usable copy under the logged night").alias("reason")
    )


def locate_exposures(
    listing: DataFrame,
    log: DataFrame,
    remote: DataFrame,
    expnums: DataFrame | None = None,
    remote_base: str = DEFAULT_REMOTE_BASE,
) -> DataFrame:
    """Source plan: the first available copy of each logged exposure under its true night.

    Local copies by root rank, ``<nite>/`` before ``<nite>/src/``; then the
    mirror; then the remote archive (lowest checksum). Unresolved exposures
    are kept with null source and location.
    """
    wanted = wanted_exposures(log, expnums)
    local = _ranked_copies(raw_exposure_files(listing, "raw"), wanted, 1, "local")
    mirror = _ranked_copies(raw_exposure_files(listing, "mirror"), wanted, 2, "mirror")
    remote_rows = remote.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(F.min("md5sum").alias("_md5"))
    remote_rows = remote_rows.join(wanted.select("expnum"), "expnum", "left_semi").select(
        "expnum",
        F.lit(3).alias("_tier"),
        F.lit(0).alias("_rank"),
        F.lit(0).alias("_src"),
        F.concat(F.lit(remote_base.rstrip("/") + "/api/retrieve/"), F.col("_md5")).alias("location"),
        F.lit("remote").alias("source"),
    )
    best = first_per_expnum(local.unionByName(mirror).unionByName(remote_rows))
    return wanted.join(best, "expnum", "left").select("expnum", "nite", "source", "location")


def holdings_by_night(log: DataFrame, local: DataFrame, mirror: DataFrame, remote: DataFrame) -> DataFrame:
    """Per night of the log: exposures logged, held locally, in the mirror, offered remotely, nowhere.

    ``local``, ``mirror`` and ``remote`` carry an ``expnum`` column; each is
    reduced to distinct exposures before the joins, so no join multiplies rows.
    """
    nights = log_nights(log).select("expnum", "nite")

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("expnum").cast("bigint")).where(F.col("expnum").isNotNull()).distinct().withColumn(name, F.lit(1))

    joined = (
        nights.join(flag(local, "_local"), "expnum", "left")
        .join(flag(mirror, "_mirror"), "expnum", "left")
        .join(flag(remote, "_remote"), "expnum", "left")
    )
    nowhere = F.col("_local").isNull() & F.col("_mirror").isNull() & F.col("_remote").isNull()
    return joined.groupBy("nite").agg(
        F.count(F.lit(1)).alias("n_logged"),
        F.count("_local").alias("n_local"),
        F.count("_mirror").alias("n_mirror"),
        F.count("_remote").alias("n_remote"),
        F.sum(F.when(nowhere, 1).otherwise(0)).cast("bigint").alias("n_nowhere"),
    )


def missing_per_night(missing: DataFrame) -> DataFrame:
    """``(nite, n_missing, min_expnum, max_expnum)`` over missing exposures (one row per ``expnum``)."""
    return missing.groupBy("nite").agg(
        F.count(F.lit(1)).alias("n_missing"),
        F.min("expnum").alias("min_expnum"),
        F.max("expnum").alias("max_expnum"),
    )


def fill_manifest(
    candidates: DataFrame,
    log: DataFrame,
    remote_base: str = DEFAULT_REMOTE_BASE,
    target_root: str = DEFAULT_TARGET_ROOT,
) -> DataFrame:
    """Fetch plan: ``(expnum, nite, md5sum, source_url, target_path)`` per candidate.

    ``nite`` comes from the observing log (null when the exposure is not
    logged, which also leaves the target path null, so such exposures are
    reported rather than fetched to a wrong place).
    """
    nights = log_nights(log).select("expnum", "nite")
    out = candidates.select("expnum", "md5sum").join(nights, "expnum", "left")
    return out.select(
        "expnum",
        "nite",
        "md5sum",
        F.concat(F.lit(remote_base.rstrip("/") + "/api/retrieve/"), F.col("md5sum")).alias("source_url"),
        raw_target_path(target_root, F.col("nite"), F.col("expnum")).alias("target_path"),
    )


def retrieval_manifest(
    exposures: DataFrame,
    source: str,
    inventory: DataFrame | None = None,
    today: str = "2023-01-01",
    target_root: str = DEFAULT_TARGET_ROOT,
    remote_base: str = DEFAULT_REMOTE_BASE,
    mirror_base: str = DEFAULT_MIRROR_BASE,
) -> DataFrame:
    """Source URL and target path for each exposure ``(expnum, nite)``, from one source.

    ``remote``: by the lowest checksum in ``inventory`` (a normalised remote
    inventory). ``mirror``: by night and name. ``legacy``: the listed fetch URL
    of ``inventory`` (a normalised legacy inventory), switched to the secure
    port while the file is still proprietary (release date after ``today``).
    Exposures with no match get a null URL.
    """
    wanted = exposures.select(F.col("expnum").cast("bigint"), F.col("nite").cast("int")).dropDuplicates(["expnum"])
    target = raw_target_path(target_root, F.col("nite"), F.col("expnum")).alias("target_path")
    if source == "mirror":
        url = F.when(
            F.col("nite").isNotNull(),
            F.concat(
                F.lit(mirror_base.rstrip("/") + "/"),
                F.format_string("%08d", F.col("nite")),
                F.lit("/DECam_"),
                F.format_string("%08d", F.col("expnum")),
                F.lit(".fits.fz"),
            ),
        )
        return wanted.select("expnum", "nite", url.alias("source_url"), target)
    if inventory is None:
        raise ValueError(f"source {source!r} needs an inventory")
    if source == "remote":
        urls = inventory.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(F.min("md5sum").alias("_md5"))
        urls = urls.select("expnum", F.concat(F.lit(remote_base.rstrip("/") + "/api/retrieve/"), F.col("_md5")).alias("source_url"))
    elif source == "legacy":
        first = inventory.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(
            F.min(F.struct("archive_file", "legacy_id", "release_date")).alias("_r")
        )
        listed = F.col("_r.legacy_id")
        secure = F.replace(F.replace(listed, F.lit("http:"), F.lit("https:")), F.lit(":7003"), F.lit(":7503"))
        proprietary = F.coalesce(F.col("_r.release_date") > F.lit(today).cast("date"), F.lit(False))
        urls = first.select("expnum", F.when(proprietary, secure).otherwise(listed).alias("source_url"))
    else:
        raise ValueError(f"unknown source {source!r}; expected remote, mirror or legacy")
    return wanted.join(urls, "expnum", "left").select("expnum", "nite", "source_url", target)
