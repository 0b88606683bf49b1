"""Managed tables on Parquet: appends, checked batches, key deletes and rewrites.

Parquet files are immutable, so a table is a series of snapshot folders under
``<root>/<name>/``. Appends add files to the current snapshot; a rewrite
(delete, status change, clustering) writes the next snapshot from the current
one and then records it, so readers never see a half-written table and a
failed rewrite leaves the previous snapshot current. Snapshot numbers are
kept as small marker rows written with Spark, so the store works on any
filesystem Spark can write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TableSpec


class TableStore:
    """Managed tables kept as Parquet snapshots under one folder.

    Snapshot folders are found by listing ``<root>/<name>/`` through the
    Hadoop file system of the session, so the store works on any file system
    Spark can write to. A snapshot becomes current only once its write has
    finished (Spark's ``_SUCCESS`` marker), so a failed rewrite leaves the
    previous snapshot current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _base(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _snapshot(self, name: str, version: int) -> str:
        return f"{self._base(name)}/snapshot={version:06d}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def version(self, name: str) -> int | None:
        """Current snapshot number of a table, or None when it does not exist."""
        fs, base = self._fs(self._base(name))
        if not fs.exists(base):
            return None
        done = []
        for status in fs.listStatus(base):
            folder = status.getPath().getName()
            if folder.startswith("snapshot=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                done.append(int(folder.split("=", 1)[1]))
        return max(done) if done else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str, spec: TableSpec | None = None) -> DataFrame:
        """The current snapshot; an empty frame of ``spec``'s schema when the table is absent."""
        v = self.version(name)
        if v is None:
            if spec is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], spec.struct)
        return self.spark.read.parquet(self._snapshot(name, v))

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot of a table (the first when absent) and read it back."""
        v = (self.version(name) or 0) + 1
        df.write.mode("errorifexists").parquet(self._snapshot(name, v))
        return self.spark.read.parquet(self._snapshot(name, v))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the current snapshot, creating the table when absent."""
        v = self.version(name)
        if v is None:
            self.create(name, df)
        else:
            df.write.mode("append").parquet(self._snapshot(name, v))

    def replace(self, name: str, df: DataFrame, layout=None) -> DataFrame:
        """Write ``df`` (usually derived from the current snapshot) as the next snapshot."""
        out = layout(df) if layout else df
        return self.create(name, out)


def _null_empty(c: Column, dtype: str, keep_empty: bool) -> Column:
    if dtype in ("float", "double"):
        return F.when(~F.isnan(c), c)
    if dtype == "string" and not keep_empty:
        return F.when(c != "", c)
    return c


def _conformed(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``batch`` cast to ``spec``, each with ``_reason``: why it does not fit by itself, or null."""
    by_lower = {c.lower(): c for c in batch.columns}
    declared = {n.lower() for n in spec.names}
    missing = sorted(declared - set(by_lower))
    extra = sorted(set(by_lower) - declared)
    if missing or extra:
        raise ValueError(f"batch does not match table {spec.name!r}: missing {missing}, extra {extra}")

    casts, problems = [], []
    for name, dtype, limit in spec.columns:
        src = F.col(by_lower[name.lower()])
        value = _null_empty(src.try_cast(dtype), dtype, name in spec.keep_empty)
        casts.append(value.alias(name))
        failed_cast = src.isNotNull() & src.try_cast(dtype).isNull()
        problems.append(F.when(failed_cast, F.lit(f"{name} does not cast to {dtype}")))
        if dtype == "string" and limit is not None:
            problems.append(F.when(F.length(src.cast("string")) > limit, F.lit(f"{name} longer than {limit}")))
    for k in spec.key:
        problems.append(F.when(F.col(by_lower[k.lower()]).isNull(), F.lit(f"key {k} is null")))
    reason = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    return batch.select(*casts, reason.alias("_reason"))


def _taken_keys(rows: DataFrame, spec: TableSpec, existing: DataFrame | None) -> DataFrame:
    """Keys that repeat within ``rows`` or are in ``existing`` already, with the reason in ``_taken``."""
    keys = list(spec.key)
    seen = rows.select(*keys, F.lit(True).alias("_new"))
    if existing is not None:
        seen = seen.unionByName(existing.select(*keys, F.lit(False).alias("_new")))
    counts = seen.groupBy(*keys).agg(F.count_if("_new").alias("_n"), F.count(F.lit(1)).alias("_all"))
    why = F.when(F.col("_n") > 1, "key repeats within the batch").otherwise("key already in the table")
    return counts.where("_n > 0 AND _all > 1").select(*keys, why.alias("_taken"))


def _split(rows: DataFrame, spec: TableSpec, taken: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Accepted rows, and rejected ones with their ``reason``."""
    if taken is not None:
        rows = rows.join(taken, list(spec.key), "left").withColumn("_reason", F.coalesce("_reason", "_taken"))
    accepted = rows.where(F.col("_reason").isNull()).select(*spec.names)
    rejects = rows.where(F.col("_reason").isNotNull()).select(*spec.names, F.col("_reason").alias("reason"))
    return accepted, rejects


def check_batch(batch: DataFrame, spec: TableSpec, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows fit for ``spec`` and rejected rows with a reason.

    Columns bind by case-insensitive name; a missing or extra column fails the
    whole batch. A row is rejected when a value does not cast to its declared
    type, a string exceeds its declared length, a key column is null, or its
    key exists in ``existing`` or repeats within the batch (every copy is
    rejected). NaN and empty strings become null, except in columns whose
    empty string is a value.
    """
    rows = _conformed(batch, spec)
    return _split(rows, spec, _taken_keys(rows, spec, existing) if spec.key else None)


def conform_and_append(store: TableStore, spec: TableSpec, batch: DataFrame, dry_run: bool = False) -> DataFrame:
    """Append the rows of ``batch`` that fit ``spec`` to its table; write the rest to ``<name>_rejects``.

    The table is created when absent. The batch is written once as it comes,
    so the work behind it never runs twice. Of the checks, only keys are
    compared across rows: those that are taken, few as a rule, are written
    down, and whole rows then go from the batch into the table without a
    shuffle. Returns the accepted rows, with ``accepted`` and ``reason``
    columns. A dry run writes nothing and returns the accepted rows as
    computed. An empty batch leaves an existing table and its rejects
    untouched.
    """
    existing = store.read(spec.name, spec) if store.exists(spec.name) else None
    flags = {"accepted": F.lit(True), "reason": F.lit(None).cast("string")}
    if dry_run:
        return check_batch(batch, spec, existing)[0].withColumns(flags)
    batch = store.create(f"_{spec.name}_batch", batch)
    if existing is not None and batch.isEmpty():
        return existing.limit(0).withColumns(flags)
    rows = _conformed(batch, spec)
    taken = store.create(f"_{spec.name}_taken", _taken_keys(rows, spec, existing)) if spec.key else None
    accepted, rejects = _split(rows, spec, taken)
    store.append(spec.name, accepted)
    store.append(f"{spec.name}_rejects", rejects)
    return accepted.withColumns(flags)


def quarantine(store: TableStore, name: str, rows: DataFrame) -> None:
    """Append rows set aside before a batch was formed (unreadable files, say) to ``<name>_quarantine``.

    Rows that are there already are not added again, so reruns leave it unchanged.
    """
    table = f"{name}_quarantine"
    if store.exists(table):
        new, old = rows.alias("new"), store.read(table).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in rows.columns]
        rows = new.join(old, same, "left_anti")
    store.append(table, rows)


def strip_directory(c: Column) -> Column:
    return F.substring_index(c, "/", -1)


def delete_by_key(table: DataFrame, keys: DataFrame, column: str = "expnum", key_column: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``column`` is not among ``keys``; repeats of kept rows stay.

    For file names both sides are compared with any directory part removed.
    """
    key_column = key_column or column
    if column == "expnum":
        drop = keys.select(F.col(key_column).cast("bigint").alias("_k")).distinct()
        return table.join(drop, table[column] == drop["_k"], "left_anti")
    drop = keys.select(strip_directory(F.col(key_column)).alias("_k")).distinct()
    return table.join(drop, strip_directory(table[column]) == drop["_k"], "left_anti")


def set_status(ledger: DataFrame, status: str, filenames: DataFrame) -> DataFrame:
    """The ledger with ``status`` set for the listed file names (repeats allowed); other rows unchanged."""
    flags = filenames.select("filename").distinct().withColumn("_hit", F.lit(True))
    out = ledger.join(flags, "filename", "left")
    return out.withColumn("status", F.when(F.col("_hit"), F.lit(status)).otherwise(F.col("status"))).select(*ledger.columns)


def band_backfill(ledger: DataFrame, exposures: DataFrame) -> DataFrame:
    """The ledger with a null ``band`` filled from the exposure table (one band per exposure)."""
    bands = exposures.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(F.min("band").alias("_band"))
    out = ledger.join(bands, "expnum", "left")
    return out.withColumn("band", F.coalesce(F.col("band"), F.col("_band"))).select(*ledger.columns)


class KeyViolation(ValueError):
    """A table's declared key repeats."""


def assert_unique(df: DataFrame, key: list[str] | tuple[str, ...]) -> None:
    """Raise :class:`KeyViolation` when a key value occurs twice."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    row = dup.first()
    if row is not None:
        raise KeyViolation(f"key {tuple(key)} repeats, for example {row.asDict()}")


def clustered(df: DataFrame, order: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` range-partitioned and sorted by its lookup columns, for min/max pruning on read."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def cluster_table(
    store: TableStore,
    name: str,
    df: DataFrame,
    key: list[str] | tuple[str, ...],
    order: list[str] | tuple[str, ...],
) -> DataFrame:
    """Check ``key`` and write ``df`` clustered by ``order`` as the next snapshot of ``name``."""
    assert_unique(df, key)
    return store.replace(name, df, layout=lambda d: clustered(d, order))
