"""Load jobs: fill the managed tables from the archive's files, idempotently.

Every load follows the same shape:

1. read the current table from a :class:`~skyledger.operators.tables.TableStore`;
2. form the work list with an anti-join against it, *before* any file is
   read, so a rerun does no work and adds nothing;
3. read and parse only the files on the work list (a semi-join on path);
4. enrich, check against the table's declaration and append; rows that do not
   fit go to ``<table>_rejects`` and unreadable files to
   ``<table>_quarantine``, each with a reason.

``force`` deletes the listed exposures first (a rewrite of the table), and
``dry_run`` computes everything and writes nothing.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, ledger, reconcile, tables
from ..operators.tables import TableStore, conform_and_append, quarantine
from ..operators.tags import TAG_RULES
from ..schemas import EXPOSURE, IMAGE, LEDGER, OBJECTS, PROCTAG, ZEROPOINT, TableSpec
from ..session import scratch_folder
from ..sources import headers
from ..sources.zeropoints import zeropoint_scan
from .archive import SQL_EXPOSURES, SQL_LEDGER, SQL_LOG_NIGHTS, SQL_RAW_FILES, Archive
from .metadata import SQL_IMAGE_ROWS, SQL_OBJECT_ROWS
from .metadata import ZEROPOINT_ROWS_SQL_FRAGMENT
from .tags import TAG_SCIENCE_CUT_SQL


class LoadResult(NamedTuple):
    """The table after the load and the rows this run appended."""

    table: DataFrame
    appended: DataFrame


def _keys(expnums: DataFrame | None) -> DataFrame | None:
    if expnums is None:
        return None
    return expnums.select(F.col("expnum").cast("bigint")).where(F.col("expnum").isNotNull()).distinct()


def _forced(store: TableStore, spec: TableSpec, expnums: DataFrame | None, force: bool, dry_run: bool) -> DataFrame:
    """The current table, after deleting ``expnums`` when ``force`` is set."""
    current = store.read(spec.name, spec)
    if force and expnums is not None and not dry_run and store.exists(spec.name):
        current = store.replace(spec.name, tables.delete_by_key(current, expnums, "expnum"))
    elif force and expnums is not None:
        current = tables.delete_by_key(current, expnums, "expnum")
    return current


def _read_headers(raw_headers: DataFrame, work: DataFrame, path_col: str) -> tuple[DataFrame, DataFrame]:
    """Parsed headers of the files on the work list, and ``(path, reason)`` for those that fail.

    Only header rows whose path is on the work list are parsed. A file read
    twice with the same result counts once.
    """
    paths = work.select(F.col(path_col).alias("path")).distinct()
    picked = raw_headers.join(paths, "path", "left_semi")
    scan = headers.parse_headers(picked, one_per_path=True)
    missing = paths.join(picked.select("path"), "path", "left_anti").select(
        "path", F.lit("no header row for the file").alias("reason")
    )
    errors = scan.errors.select("path", F.col("error").alias("reason")).unionByName(missing)
    return scan.rows, errors


def load_exposures(
    store: TableStore,
    listing: DataFrame,
    raw_headers: DataFrame,
    log: DataFrame,
    expnums: DataFrame | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Add one exposure row for each locally held exposure not yet in the table.

    The file of each exposure is chosen as in :func:`reconcile.choose_local_copies`.
    Exposures already in the table are skipped before any header is parsed.
    Held exposures that are not logged, lie under another night, or have only
    empty files and broken links go to the quarantine.
    """
    keys = _keys(expnums)
    current = _forced(store, EXPOSURE, keys, force, dry_run)
    chosen = reconcile.choose_local_copies(listing, log, keys)
    work = chosen.join(current.select("expnum"), "expnum", "left_anti")
    rows, errors = _read_headers(raw_headers, work, "path")
    batch = enrich.exposure_enrich(rows)
    if not dry_run:
        quarantine(store, EXPOSURE.name, errors.unionByName(reconcile.without_usable_copy(listing, chosen, keys)))
    appended = conform_and_append(store, EXPOSURE, batch, dry_run)
    table = appended.select(*EXPOSURE.names) if dry_run else store.read(EXPOSURE.name, EXPOSURE)
    return LoadResult(table, appended)


def load_ledger(
    store: TableStore,
    listing: DataFrame,
    jobs: DataFrame,
    exposures: DataFrame,
    expnums: DataFrame | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Register the products of finished jobs that have no ledger row, as ``processed``.

    Products are the four product types in each exposure's preferred product
    directory. Names that do not parse go to the rejects; a missing band is
    filled from the exposure table. ``expnums`` limits the load to those
    exposures, and ``force`` registers them anew; exposures without a finished
    job keep their rows.
    """
    finished = ledger.completed_jobs(jobs)
    keys = _keys(expnums)
    if keys is not None:
        finished = finished.join(keys, "expnum", "left_semi")
        keys = _keys(finished)
    current = _forced(store, LEDGER, keys, force, dry_run)
    work = ledger.unarchived_jobs(finished, current)
    rows, rejects = ledger.register_products(listing, work)
    batch = tables.band_backfill(rows, exposures)
    if not dry_run:
        quarantine(store, LEDGER.name, rejects)
    appended = conform_and_append(store, LEDGER, batch, dry_run)
    table = appended.select(*LEDGER.names) if dry_run else store.read(LEDGER.name, LEDGER)
    return LoadResult(table, appended)


def load_images(
    store: TableStore,
    ledger_table: DataFrame,
    image_headers: DataFrame,
    expnums: DataFrame | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Add one image row for each ledger ``immask`` file not yet in the image table."""
    keys = _keys(expnums)
    current = _forced(store, IMAGE, keys, force, dry_run)
    work = ledger.ledger_paths(ledger_table).where(F.col("filetype") == "immask")
    if keys is not None:
        work = work.join(keys, "expnum", "left_semi")
    work = work.join(current.select("filename"), "filename", "left_anti")
    rows, errors = _read_headers(image_headers, work, "filepath")
    batch = enrich.image_enrich(rows)
    if not dry_run:
        quarantine(store, IMAGE.name, errors)
    appended = conform_and_append(store, IMAGE, batch, dry_run)
    table = appended.select(*IMAGE.names) if dry_run else store.read(IMAGE.name, IMAGE)
    return LoadResult(table, appended)


def load_zeropoints(
    store: TableStore,
    ledger_table: DataFrame,
    zeropoint_rows: DataFrame,
    expnums: DataFrame | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Add the rows of each ledger ``allzp`` file not yet in the zeropoint table.

    Rows whose ids disagree with their catalog name go to the rejects.
    """
    keys = _keys(expnums)
    current = _forced(store, ZEROPOINT, keys, force, dry_run)
    work = ledger_table.where(F.col("filetype") == "allzp").select("filename", "expnum")
    if keys is not None:
        work = work.join(keys, "expnum", "left_semi")
    work = work.join(current.select("filename").distinct(), "filename", "left_anti")
    rows = zeropoint_scan(zeropoint_rows).join(
        work.select(F.col("filename").alias("source_file")).distinct(), "source_file", "left_semi"
    )
    conformed = enrich.zeropoint_conform(rows)
    if not dry_run:
        quarantine(store, ZEROPOINT.name, conformed.errors)
    appended = conform_and_append(store, ZEROPOINT, conformed.rows, dry_run)
    table = appended.select(*ZEROPOINT.names) if dry_run else store.read(ZEROPOINT.name, ZEROPOINT)
    return LoadResult(table, appended)


def load_objects(
    store: TableStore,
    catalog_objects: DataFrame,
    catalog_headers: DataFrame,
    filenames: DataFrame | None = None,
    listing: DataFrame | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> LoadResult:
    """Load the detections of ledger catalogs; each catalog succeeds or fails alone.

    The work list is the ledger's ``fullcat`` files in status ``processed``,
    or the named files (``filenames``) that are not yet ``uploaded``; with
    ``force`` those are loaded again too. Named files that the ledger lacks are
    registered first if ``listing`` holds them. A
    catalog without a header, or with any detection whose aperture arrays do
    not hold twelve values, is ``failed`` and writes nothing; the others are
    ``uploaded`` with all their detections (none is fine). Objects are
    written before statuses, and a retried file's earlier rows are replaced,
    so a crash between the two writes is repaired by running again.
    """
    current_ledger = store.read(LEDGER.name, LEDGER)
    if filenames is not None and listing is not None:
        unknown = filenames.select("filename").distinct().join(current_ledger, "filename", "left_anti")
        found = ledger.processed_rows(ledger.product_classify(listing).join(unknown, "filename", "left_semi"))
        if dry_run:
            current_ledger = current_ledger.unionByName(found.select(*LEDGER.names))
        else:
            conform_and_append(store, LEDGER, found)
            current_ledger = store.read(LEDGER.name, LEDGER)
    catalogs = ledger.ledger_paths(current_ledger).where(F.col("filetype") == "fullcat")
    if filenames is None:
        work = catalogs.where(F.col("status") == "processed")
    else:
        work = catalogs.join(filenames.select("filename").distinct(), "filename", "left_semi").where(
            F.lit(force) | F.col("status").isNull() | (F.col("status") != "uploaded")
        )
    work = work.select("filename", F.col("filepath").alias("catalog"))
    return _load_catalogs(store, work, catalog_objects, catalog_headers, dry_run)


def _load_catalogs(
    store: TableStore, work: DataFrame, catalog_objects: DataFrame, catalog_headers: DataFrame, dry_run: bool
) -> LoadResult:
    """Loads the catalogs of ``work`` (``filename``, ``catalog``), in place of rows loaded before, and sets their status."""
    objects = catalog_objects.join(work.select("catalog"), "catalog", "left_semi")
    heads = catalog_headers.join(work.select(F.col("catalog").alias("path")), "path", "left_semi")

    verdicts = enrich.catalog_verdicts(objects)
    have_header = heads.select(F.col("path").alias("catalog")).distinct().withColumn("_header", F.lit(True))
    outcome = work.join(verdicts, "catalog", "left").join(have_header, "catalog", "left")
    ok = F.col("_header").isNotNull() & (F.coalesce(F.col("n_bad"), F.lit(0)) == 0)
    outcome = outcome.select("filename", "catalog", F.when(ok, "uploaded").otherwise("failed").alias("status"))
    rows = enrich.object_rows(enrich.loadable_objects(objects, heads))
    if dry_run:
        return LoadResult(rows, rows)

    outcome = store.create("_object_outcomes", outcome)
    existing = store.read(OBJECTS.name, OBJECTS)
    if outcome.isEmpty():
        return LoadResult(existing, existing.limit(0))
    retried = outcome.select("filename")
    if store.exists(OBJECTS.name) and not existing.join(retried, "filename", "left_semi").isEmpty():
        store.replace(OBJECTS.name, tables.delete_by_key(existing, retried, "filename"))
    appended = conform_and_append(store, OBJECTS, rows)
    statuses = outcome.select("filename", F.col("status").alias("_new"))
    marked = store.read(LEDGER.name, LEDGER).join(statuses, "filename", "left")
    marked = marked.withColumn("status", F.coalesce(F.col("_new"), F.col("status"))).select(*LEDGER.names)
    store.replace(LEDGER.name, marked)
    return LoadResult(store.read(OBJECTS.name, OBJECTS), appended)


class NamedCatalogs(NamedTuple):
    """What became of named catalog files, and the names that are none."""

    files: DataFrame
    rejected: DataFrame


def load_named_catalogs(
    store: TableStore,
    paths: DataFrame,
    catalog_objects: DataFrame,
    catalog_headers: DataFrame,
    force: bool = False,
) -> NamedCatalogs:
    """Load the detections of the catalog files in ``paths``, wherever they lie.

    Files that the ledger lacks are registered first, whether or not their
    job has finished. Files already ``uploaded`` are left alone unless
    ``force`` is set; then their new rows replace the old ones. Of several paths
    with one file name the smallest counts. Names that are no catalog's go to
    the quarantine.

    ``files`` has one row per file loaded: its ``filename`` and ``path``, whether it was
    ``newly_registered``, its ``status``, and ``n_objects``, its rows in the object table.
    """
    parsed = ledger.classify_products(paths.select("path").where(F.col("path").isNotNull()).distinct())
    parsed = parsed.withColumn("catalog", ledger.file_path(F.col("path"), F.col("filename"), F.col("compression")))
    is_catalog = F.col("error").isNull() & (F.col("filetype") == "fullcat")
    reason = F.coalesce(F.col("error"), F.lit("not an object catalog"))
    rejected = parsed.where(~F.coalesce(is_catalog, F.lit(False))).select(F.col("catalog").alias("path"), reason.alias("reason"))
    quarantine(store, OBJECTS.name, rejected)

    known = store.read(LEDGER.name, LEDGER).select("filename", "status", F.lit(True).alias("_known"))
    fields = [c for c in LEDGER.names if c not in ("filename", "status")]
    named = parsed.where(is_catalog).groupBy("filename").agg(F.min_by(F.struct("catalog", *fields), "catalog").alias("_r"))
    named = named.select("filename", "_r.*").join(known, "filename", "left")
    if not force:
        named = named.where(F.col("status").isNull() | (F.col("status") != "uploaded"))
    # Written down before the ledger changes: it says which files were new.
    named = store.create("_named_catalogs", named)
    unknown = named.where(F.col("_known").isNull()).withColumn("status", F.lit("processed"))
    conform_and_append(store, LEDGER, unknown.select(*LEDGER.names))

    table = _load_catalogs(store, named.select("filename", "catalog"), catalog_objects, catalog_headers, False).table
    counts = table.groupBy("filename").agg(F.count(F.lit(1)).alias("n_objects"))
    statuses = store.read(LEDGER.name, LEDGER).select("filename", "status")
    files = named.drop("status", "path").join(statuses, "filename").join(counts, "filename", "left").select(
        "filename",
        F.col("catalog").alias("path"),
        F.col("_known").isNull().alias("newly_registered"),
        "status",
        F.coalesce("n_objects", F.lit(0)).alias("n_objects"),
    )
    return NamedCatalogs(files, rejected)


class TwoSources(ValueError):
    """A tag load was given both caller SQL and an id list."""


def load_tag(
    store: TableStore,
    tag: str,
    created_by: str,
    created_date: dt.datetime,
    exposures: DataFrame | None = None,
    qa: DataFrame | None = None,
    rule: str | None = None,
    sql: DataFrame | None = None,
    ids: DataFrame | None = None,
    dry_run: bool = False,
) -> LoadResult:
    """Append ``(expnum, tag, created_date, created_by)`` for the exposures a source selects.

    The source is exactly one of: a registered rule over ``exposures`` (and
    ``qa`` for the quality rule), the result of caller SQL (a DataFrame with
    ``expnum``), or an id list (a DataFrame with ``expnum``). Pairs already in
    the tag table are not added again, so the key ``(expnum, tag)`` holds.
    """
    if sql is not None and ids is not None:
        raise TwoSources("give caller SQL or an id list, not both")
    given = [s for s in (rule, sql, ids) if s is not None]
    if len(given) != 1:
        raise ValueError("give exactly one source: a tag rule, caller SQL or an id list")
    if rule is not None:
        if rule not in TAG_RULES:
            raise ValueError(f"unknown tag rule {rule!r}; expected one of {sorted(TAG_RULES)}")
        picked = TAG_RULES[rule](exposures, qa) if rule == "quality_cut" else TAG_RULES[rule](exposures)
    else:
        picked = sql if sql is not None else ids
    current = store.read(PROCTAG.name, PROCTAG)
    batch = (
        picked.select(F.col("expnum").cast("bigint"))
        .where(F.col("expnum").isNotNull())
        .distinct()
        .select(
            "expnum",
            F.lit(tag).alias("tag"),
            F.lit(created_date.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_date"),
            F.lit(created_by).alias("created_by"),
        )
        .join(current.select("expnum", "tag"), ["expnum", "tag"], "left_anti")
    )
    appended = conform_and_append(store, PROCTAG, batch, dry_run)
    table = appended.select(*PROCTAG.names) if dry_run else store.read(PROCTAG.name, PROCTAG)
    return LoadResult(table, appended)


# Jobs over one archive folder, each loading into a new store under the
# session's shared checkpoint folder.


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_folder(spark, purpose))


def _ledger_into(store: TableStore, a: Archive) -> DataFrame:
    return load_ledger(store, a.listing, a.jobs, a.exposure_bands).table


def run_load_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Build the exposure table from the listing, the raw headers and the log."""
    a = Archive(spark, root)
    result = load_exposures(_store(spark, "load-exposures"), a.listing, a.table("raw_headers"), a.log)
    return result.table.select(
        "expnum", "nite", "date_obs", "band", "exptime", "radeg", "decdeg", "propid", "filepath", "filename"
    )


def run_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Register the products of finished jobs in a new ledger."""
    return _ledger_into(_store(spark, "load-ledger"), Archive(spark, root))


def run_load_images(spark: SparkSession, root: str) -> DataFrame:
    """Register products, then build the image table from their ``SCI`` headers."""
    a = Archive(spark, root)
    store = _store(spark, "load-images")
    result = load_images(store, _ledger_into(store, a), a.table("image_headers"))
    return result.table.select(
        "filename", "expnum", "ccdnum", "ccdname", "band", "airmass", "ra_cent", "dec_cent", "filetype"
    )


def run_load_zeropoints(spark: SparkSession, root: str) -> DataFrame:
    """Register products, then build the zeropoint table from their merged zeropoint files."""
    a = Archive(spark, root)
    store = _store(spark, "load-zeropoints")
    return load_zeropoints(store, _ledger_into(store, a), a.table("zeropoint_rows")).table


def run_load_objects(spark: SparkSession, root: str) -> DataFrame:
    """Register products, then load the detections of every processed catalog."""
    a = Archive(spark, root)
    store = _store(spark, "load-objects")
    _ledger_into(store, a)
    result = load_objects(store, a.table("catalog_objects"), a.table("catalog_headers"))
    return result.table.select(
        "filename", "object_number", "expnum", "ccdnum", "nite", "band", "ra", "dec", "flux_aper_1", "flux_aper_12"
    )


def reload_failed_exposures(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after exposures with a failed catalog are registered anew, so that all their files load again."""
    a = Archive(spark, root)
    store = _store(spark, "reload-ledger")
    _ledger_into(store, a)
    load_objects(store, a.table("catalog_objects"), a.table("catalog_headers"))
    failed = store.read(LEDGER.name, LEDGER).where(F.col("status") == "failed").select("expnum")
    result = load_ledger(store, a.listing, a.jobs, a.exposure_bands, failed, force=True)
    return result.table.select("filename", "path", "expnum", "ccdnum", "band", "filetype", "status")


def run_load_named_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Load every catalog file there is again, also those of unfinished jobs."""
    a = Archive(spark, root)
    store = _store(spark, "load-named-catalogs")
    _ledger_into(store, a)
    objects, heads = a.table("catalog_objects"), a.table("catalog_headers")
    load_objects(store, objects, heads)
    paths = heads.select("path").union(objects.select("catalog").distinct())
    return load_named_catalogs(store, paths, objects, heads, force=True).files


# Parameters of the tag job run over an archive folder.
TAG_NAME = "science_cut"
TAG_CREATED_BY = "skyledger"
TAG_CREATED_DATE = dt.datetime(2023, 1, 1)


def run_load_tag(spark: SparkSession, root: str, rule: str = TAG_NAME) -> DataFrame:
    """Tag the exposures a registered rule selects, in a new tag table."""
    a = Archive(spark, root)
    store = _store(spark, "load-tag")
    result = load_tag(store, rule, TAG_CREATED_BY, TAG_CREATED_DATE, a.exposure_summary, a.qa, rule=rule)
    return result.appended.select(*PROCTAG.names)


# Reference SQL of the jobs above, each run into an empty store (see the note
# in :mod:`skyledger.plans.archive`).

LOAD_EXPOSURES_SQL = f"""WITH {SQL_RAW_FILES},
{SQL_LOG_NIGHTS},
chosen AS (
    SELECT r.expnum AS file_expnum, r.path FROM raw_files r JOIN log_nights l ON l.expnum = r.expnum AND l.nite = r.nite
    WHERE r.tree = 'raw' AND coalesce(r.length > 0, false) AND NOT (r.is_link AND NOT r.target_exists)
    QUALIFY row_number() OVER (PARTITION BY r.expnum ORDER BY r.root_rank, r.in_src, r.path) = 1
),
{SQL_EXPOSURES},
batch AS (
    SELECT e.expnum,
           CAST(strftime(CASE WHEN date_obs = date_trunc('day', date_obs) THEN date_obs
                              ELSE date_obs - INTERVAL 12 HOUR END, '%Y%m%d') AS INTEGER) AS nite,
           date_obs, band, CAST(exptime AS FLOAT) AS exptime, CAST(radeg AS FLOAT) AS radeg,
           CAST(decdeg AS FLOAT) AS decdeg, propid, e.path AS filepath,
           regexp_replace(regexp_extract(e.path, '[^/]*$'), '\\.fz$', '') AS filename
    FROM exposure_gal e JOIN chosen c ON c.path = e.path
)
SELECT * FROM batch
WHERE expnum IS NOT NULL AND expnum IN (SELECT expnum FROM batch GROUP BY expnum HAVING count(*) = 1)
  AND coalesce(length(propid) <= 20, true) AND length(filepath) <= 80 AND length(filename) <= 50"""

LOAD_IMAGES_SQL = f"""WITH {SQL_LEDGER},
{SQL_IMAGE_ROWS}
SELECT i.filename, i.expnum, i.ccdnum, i.ccdname, i.band, i.airmass, i.ra_cent, i.dec_cent, i.filetype
FROM image_rows i JOIN ledger l ON l.filepath = i.path AND l.filetype = 'immask'"""

LOAD_ZEROPOINTS_SQL = f"""WITH {SQL_LEDGER},
{ZEROPOINT_ROWS_SQL_FRAGMENT}
SELECT * FROM zp WHERE filename IN (SELECT filename FROM ledger WHERE filetype = 'allzp')"""

LOAD_OBJECTS_SQL = f"""WITH {SQL_LEDGER},
{SQL_OBJECT_ROWS}
SELECT filename, object_number, expnum, ccdnum, nite, band, ra, dec, flux_aper_1, flux_aper_12
FROM object_rows WHERE catalog IN (SELECT filepath FROM ledger WHERE filetype = 'fullcat')"""

_SQL_GOOD_CATALOG = """{path} IN (SELECT path FROM catalog_headers)
         AND {path} NOT IN (SELECT catalog FROM catalog_objects GROUP BY catalog
                            HAVING NOT bool_and(coalesce(len(flux_aper) = 12 AND len(fluxerr_aper) = 12, false)))"""

RELOAD_FAILED_EXPOSURES_SQL = f"""WITH {SQL_LEDGER},
judged AS (
    SELECT *, CASE WHEN filetype <> 'fullcat' THEN 'processed' WHEN {_SQL_GOOD_CATALOG.format(path="filepath")}
                   THEN 'uploaded' ELSE 'failed' END AS outcome
    FROM ledger
)
SELECT filename, path, expnum, ccdnum, band, filetype,
       CASE WHEN expnum IN (SELECT expnum FROM judged WHERE outcome = 'failed') THEN 'processed' ELSE outcome END AS status
FROM judged"""

LOAD_NAMED_CATALOGS_SQL = f"""WITH {SQL_LEDGER},
named AS (
    SELECT regexp_extract(path, '[^/]*$') AS filename, min(path) AS path
    FROM (SELECT path FROM catalog_headers UNION SELECT catalog FROM catalog_objects)
    WHERE regexp_matches(path, '(^|/)D[0-9]{{8}}_[^_/]+_[0-9]+_r[0-9]+p[0-9]+_fullcat\\.fits$')
    GROUP BY 1
),
judged AS (SELECT *, {_SQL_GOOD_CATALOG.format(path="named.path")} AS good FROM named)
SELECT filename, path, filename NOT IN (SELECT filename FROM ledger) AS newly_registered,
       CASE WHEN good THEN 'uploaded' ELSE 'failed' END AS status,
       CASE WHEN good THEN (SELECT count(*) FROM catalog_objects o WHERE o.catalog = judged.path) ELSE 0 END AS n_objects
FROM judged"""

LOAD_TAG_SQL = f"""WITH tagged AS ({TAG_SCIENCE_CUT_SQL})
SELECT expnum, 'science_cut' AS tag, TIMESTAMP '2023-01-01 00:00:00' AS created_date, 'skyledger' AS created_by
FROM tagged"""
