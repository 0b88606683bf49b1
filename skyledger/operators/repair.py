"""Plans that replace damaged raw files and deliver requested exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import raw_target_path
from ..session import checkpoint_dir
from . import reconcile
from .audit import corrupt_file_audit
from .inventory import raw_exposure_files

RETRIEVE = "/api/retrieve/"


def judged_copies(listing: DataFrame, raw_headers: DataFrame, checksums: DataFrame, remote: DataFrame) -> DataFrame:
    """``(path, expnum, root_rank, reason)`` of all local copies; the reason is null for undamaged ones.

    ``audit``: the file audit finds the copy bad. ``checksum``: its content has
    a checksum, the archive lists the exposure, and no checksum listed is equal
    (letter case aside). Files without a checksum, and unlisted exposures,
    prove nothing.
    """
    copies = corrupt_file_audit(listing, raw_headers, links=True, extra=("root_rank",))
    read = checksums.where("md5 is not null").select("path", F.lower("md5").alias("_md5")).distinct()
    listed = remote.where("expnum is not null").select("expnum", F.lower("md5sum").alias("_md5")).distinct()
    compared = copies.select("path", "expnum").join(read, "path")
    known = compared.join(listed.select("expnum").distinct(), "expnum", "left_semi")
    wrong = known.join(listed, ["expnum", "_md5"], "left_anti").select("path").distinct().withColumn("_wrong", F.lit(True))
    reason = F.when(F.col("verdict") == "bad", "audit").when(F.col("_wrong"), "checksum")
    return copies.join(wrong, "path", "left").select("path", "expnum", "root_rank", reason.alias("reason"))


def repair_plan(
    listing: DataFrame,
    raw_headers: DataFrame,
    checksums: DataFrame,
    remote: DataFrame,
    blocked: DataFrame,
    remote_base: str = reconcile.DEFAULT_REMOTE_BASE,
) -> DataFrame:
    """One row per damaged local copy, with the first sound copy of its exposure as ``source`` and ``location``.

    Undamaged local copies come first, by root rank and path; then usable
    mirror copies of any night; then the archive's file with the lowest
    checksum, unless the exposure is blocked. Without any, both are null.
    """
    # The verdicts serve both sides of the plan: files to replace and files to take.
    copies = judged_copies(listing, raw_headers, checksums, remote)
    checkpoint_dir(listing.sparkSession)
    copies = copies.checkpoint()
    damaged = copies.where("reason is not null").select("path", "expnum", "reason")
    wanted = damaged.select("expnum").distinct()

    def offered(files: DataFrame, tier: int, source: str, rank, src, location) -> DataFrame:
        return files.join(wanted, "expnum", "left_semi").select(
            "expnum", F.lit(tier).alias("_tier"), rank.alias("_rank"), src.alias("_src"), location.alias("location"), F.lit(source).alias("source")
        )

    none = F.lit(0)
    local = offered(copies.where("reason is null"), 1, "local", F.col("root_rank"), none, F.col("path"))
    mirrored = reconcile.usable(raw_exposure_files(listing, "mirror"))
    mirrored = offered(mirrored, 2, "mirror", F.col("root_rank"), F.col("in_src").cast("int"), F.col("path"))
    held = remote.where("expnum is not null").groupBy("expnum").agg(F.min("md5sum").alias("_md5")).join(blocked, "expnum", "left_anti")
    fetched = offered(held, 3, "remote", none, none, F.concat(F.lit(remote_base.rstrip("/") + RETRIEVE), F.col("_md5")))
    best = reconcile.first_per_expnum(local.unionByName(mirrored).unionByName(fetched))
    return damaged.join(best, "expnum", "left").select("path", "expnum", "reason", "source", "location")


def delivery_plan(
    listing: DataFrame,
    log: DataFrame,
    remote: DataFrame,
    legacy: DataFrame,
    expnums: DataFrame | None = None,
    force: bool = False,
    use_legacy: bool = True,
    today: str = "2023-01-01",
    target_root: str = reconcile.DEFAULT_TARGET_ROOT,
) -> DataFrame:
    """What to do for each requested exposure: ``skip``, ``link``, ``fetch`` or ``none``.

    Exposures whose target file exists are skipped, unless ``force``. Others
    are linked to a local copy, or fetched from the mirror, the remote archive
    or, last, the legacy archive (not without ``use_legacy``).
    """
    located = reconcile.locate_exposures(listing, log, remote, expnums)
    located = located.withColumn("target_path", raw_target_path(target_root, F.col("nite"), F.col("expnum")))
    if use_legacy:
        urls = reconcile.retrieval_manifest(located.where("source is null"), "legacy", legacy.where("legacy_id is not null"), today)
        urls = urls.where("source_url is not null").select("expnum", "source_url")
        located = located.join(urls, "expnum", "left").select(
            "expnum", "nite", "target_path",
            F.when(F.col("source_url").isNotNull(), "legacy").otherwise(F.col("source")).alias("source"),
            F.coalesce("source_url", "location").alias("location"),
        )
    present = raw_exposure_files(listing, "raw").where("target_exists").select(F.col("path").alias("target_path"), F.lit(not force).alias("_skip"))
    planned = located.join(present, "target_path", "left").withColumn("_skip", F.coalesce("_skip", F.lit(False)))
    action = (
        F.when(F.col("_skip"), "skip")
        .when(F.col("source") == "local", "link")
        .when(F.col("source").isNotNull(), "fetch")
        .otherwise("none")
    )
    return planned.select(
        "expnum", "nite", "target_path", action.alias("action"),
        *[F.when(~F.col("_skip"), F.col(c)).alias(c) for c in ("source", "location")],
    )
