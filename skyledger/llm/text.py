"""Column expressions and small helpers the corpus operators share."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir, scratch_folder

# The six ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\f\r"


def share_package(spark: SparkSession) -> None:
    """Lets Python workers find this package where the driver did, if it isn't installed for them."""
    root, known = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = [p for p in known.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        known["PYTHONPATH"] = os.pathsep.join([*paths, root])


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def space_words(text: Column) -> Column:
    """The words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its first ``count`` words, with the white space between them as it is."""
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.regexp_replace(F.array_join(F.slice(pieces, 1, count.cast("int")), ""), r"[\x20\x09-\x0D]+\z", "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def row_key(row_id: Column, text: Column) -> Column:
    """A 128-bit key of a row's id and text.

    Rows that repeat both share a key, and so share whatever is decided from
    their content; a null id or text is a value of its own.
    """
    known = F.concat(
        F.coalesce(F.concat(F.lit("i"), row_id.cast("string")), F.lit("n")),
        F.when(text.isNull(), "n").otherwise("t"),
        F.coalesce(text, F.lit("")),
    )
    return F.unhex(F.md5(known))


def crc_fold(row_id: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(row_id.cast("string").cast("binary")) % folds


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that several readers share the work."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared checkpoint folder: for results too large to keep as raw rows."""
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it is counted to have at most ``max_rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def likely_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, and about one in sixteen of the others.

    Every task gets a bit map with 16 bits a key, not the keys: two bytes each, however many there are.
    """
    places = F.lit(max(1 << 15, 16 * keys.count()))

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), places) + 1

    bits = keys.groupBy(F.bitmap_bucket_number(place(F.col(key))).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col(key)))).alias("_bits")
    )
    bit = F.bitmap_bit_position(place(F.col(key)))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    there = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    found = (F.bitmap_bucket_number(place(F.col(key))) == F.col("_block")) & there
    return df.join(F.broadcast(bits), found, "left_semi")


def drawn_labels(labels: DataFrame, label: str, row_id: str, rows_per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``rows_per_label`` rows of each label (0 and 1), drawn by a hash of their id, and how many there are in all.

    The draw is made before labels meet their texts, so that few texts are ever moved.
    """
    rows = labels.where(F.col(label).isin(0, 1))
    sizes = {int(r[label]): r["count"] for r in rows.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, rows_per_label / sizes.get(1, 1)).otherwise(rows_per_label / sizes.get(0, 1))
    draw = F.pmod(F.xxhash64(F.col(row_id).cast("string")), F.lit(1 << 20))
    return rows.where(draw < share * (1 << 20)), sizes
