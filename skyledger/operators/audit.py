"""File audits: which raw files are corrupt, and whether fetched files match the inventory.

Cheap checks run first, on listing columns; only the files they cannot
decide need their header (a narrow join with one header row per file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cards import keyword_value
from .inventory import raw_exposure_files

MIN_SIZE = 250 * 1024 * 1024
# A whole raw exposure holds a primary header and 70 detector extensions.
WHOLE_NEXTEND = 70


def corrupt_file_audit(
    listing: DataFrame,
    raw_headers: DataFrame,
    expmin: int = 0,
    expmax: int = 100_000_000,
    links: bool = False,
    min_size: int = MIN_SIZE,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """``(path, expnum, length, verdict, reason)`` for raw files with ``expmin < expnum < expmax``.

    Rules in order: without ``links``, links are kept and not looked at
    further; with it, a link to nothing is bad; an empty file (or one of
    unknown length) is bad; a file under ``min_size`` is bad unless its header
    (``raw_headers``: ``path``, ``cards``, ``read_error``; of several readable
    ones the greatest card list, as in the header scan) shows the full extension count. Files of ``min_size`` or more are kept
    without opening them. Only the headers of undersized files are looked at,
    and only their NEXTEND card is read. ``extra`` names further columns of
    the files to keep.
    """
    files = raw_exposure_files(listing, "raw").where(
        (F.col("expnum") > F.lit(expmin)) & (F.col("expnum") < F.lit(expmax))
    )
    broken = F.col("is_link") & ~F.col("target_exists")
    empty = F.col("length").isNull() | (F.col("length") == 0)
    small = files.where(~broken & ~empty & (F.col("length") < F.lit(min_size))).select("path")
    readable = raw_headers.where(F.col("cards").isNotNull() & F.col("read_error").isNull())
    whole = (
        readable.join(small, "path", "left_semi")
        .groupBy("path")
        .agg(F.max("cards").alias("cards"))
        .select("path", keyword_value(F.col("cards"), "NEXTEND").try_cast("int").alias("_nextend"))
        .where(F.col("_nextend") == WHOLE_NEXTEND)
        .select("path")
        .withColumn("_whole", F.lit(True))
    )
    joined = files.join(whole, "path", "left")
    undersized = (F.col("length") < F.lit(min_size)) & F.col("_whole").isNull()
    reason = (
        F.when(F.col("is_link") & ~F.lit(links), F.lit(None).cast("string"))
        .when(broken, F.lit("broken link"))
        .when(empty, F.lit("empty file"))
        .when(undersized, F.lit("undersized and not whole"))
    )
    return joined.select(
        "path",
        "expnum",
        "length",
        F.when(reason.isNull(), "keep").otherwise("bad").alias("verdict"),
        reason.alias("reason"),
        *extra,
    )


def integrity_audit(fetched: DataFrame, inventory: DataFrame, checksums: DataFrame | None = None) -> DataFrame:
    """Verdict per fetched raw file against the inventory's size and checksum.

    ``fetched`` is a listing of fetched files; ``inventory`` a normalised
    inventory with ``expnum``, ``md5sum`` and ``filesize`` (several rows per
    exposure are all candidates, and the best one decides); ``checksums``
    optionally maps ``path`` to the MD5 of the file's content, null where the
    file could not be read. Checksums are compared without regard to case. Verdicts: ``not in inventory``, ``size mismatch``,
    ``checksum mismatch``, ``unread``, ``checksum not compared`` (nothing
    differs, but the file or the inventory has no checksum) and ``ok``, which
    takes an equal checksum.
    """
    files = raw_exposure_files(fetched, "raw").select("path", "expnum", "length")
    inv = inventory.where(F.col("expnum").isNotNull()).select(
        "expnum", F.col("filesize").alias("_size"), F.lower("md5sum").alias("_md5"), F.lit(True).alias("_listed")
    )
    cand = files.join(inv, "expnum", "left")
    if checksums is not None:
        read = checksums.groupBy("path").agg(F.max(F.lower("md5")).alias("_file_md5")).withColumn("_tried", F.lit(True))
        cand = cand.join(read, "path", "left")
    else:
        cand = cand.withColumns({"_file_md5": F.lit(None).cast("string"), "_tried": F.lit(None).cast("boolean")})
    # How far a candidate agrees: not in size, not in checksum, as far as known, fully.
    agreement = (
        F.when(F.col("length") != F.col("_size"), 0)
        .when(F.col("_file_md5") != F.col("_md5"), 1)
        .when(F.col("_file_md5") == F.col("_md5"), 3)
        .otherwise(2)
    )
    per_file = cand.groupBy("path", "expnum", "length").agg(
        F.count("_listed").alias("n_candidates"),
        F.max(agreement).alias("_agreement"),
        F.max("_file_md5").alias("md5"),
        F.max("_tried").alias("_tried"),
    )
    verdict = (
        F.when(F.col("n_candidates") == 0, "not in inventory")
        .when(F.col("_agreement") == 0, "size mismatch")
        .when(F.col("_agreement") == 1, "checksum mismatch")
        .when(F.col("_agreement") == 3, "ok")
        .when(F.col("_tried") & F.col("md5").isNull(), "unread")
        .otherwise("checksum not compared")
    )
    return per_file.select("path", "expnum", "length", "md5", "n_candidates", verdict.alias("verdict"))


def file_checksums(paths: DataFrame) -> DataFrame:
    """``(path, md5)`` of file contents, streamed in chunks on the executors."""
    import hashlib
    from collections.abc import Iterator

    import pandas as pd

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            sums = []
            for path in batch["path"]:
                try:
                    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path)
                    h = hashlib.md5()
                    with filesystem.open_input_stream(inner) as stream:
                        while chunk := stream.read(8 << 20):
                            h.update(chunk)
                    sums.append(h.hexdigest())
                except OSError:
                    sums.append(None)
            yield pd.DataFrame({"path": batch["path"], "md5": sums})

    return paths.select("path").mapInPandas(digest, "path string, md5 string")
