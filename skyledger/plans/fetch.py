"""Jobs that decide what to fetch: searches, deduplication, reconciliation and manifests.

A fill run is one lazy plan: normalise the inventory snapshot, search it,
keep one row per exposure, subtract holdings and the block list, look up the
night in the observing log and format source and target. The manifest is
written as a table and read back, which also cuts the lineage for whoever
fetches from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reconcile, search
from ..operators.tables import TableStore
from ..session import scratch_folder
from ..sources import idlists, inventories, snapshots
from .archive import (
    REMOTE_BASE,
    SQL_BLOCKED,
    SQL_CANDIDATES,
    SQL_LOG_NIGHTS,
    SQL_RAW_FILES,
    SQL_RAW_KEYS,
    SQL_REMOTE,
    SQL_SEARCH,
    TARGET_ROOT,
    Archive,
)

# The main survey's proposal, the default for proposal fills.
MAIN_SURVEY_PROPID = "2012B-0001"


def remote_inventory_scan(spark: SparkSession, root: str) -> DataFrame:
    """The remote inventory snapshot, normalised."""
    return Archive(spark, root).remote.drop("original_filename")


def legacy_inventory_scan(spark: SparkSession, root: str, night_from: str = "start_date") -> DataFrame:
    """The legacy inventory, normalised."""
    legacy = Archive(spark, root).legacy(night_from)
    return legacy.select("archive_file", "expnum", "nite", "md5sum", "release_date", "date_obs", "filesize")


def id_list_scan(spark: SparkSession, root: str, list_name: str = "blocklist") -> DataFrame:
    """Entries of one id list."""
    return idlists.id_list_scan(Archive(spark, root).table("id_lists"), list_name).rows


def archive_search(spark: SparkSession, root: str) -> DataFrame:
    """Remote inventory rows meeting the default raw science search."""
    found = Archive(spark, root).search()
    return found.select("md5sum", "expnum", "nite", "filter", "exposure", "proposal", "release_date")


def legacy_archive_search(spark: SparkSession, root: str) -> DataFrame:
    """Earliest legacy rows meeting the legacy raw science search."""
    a = Archive(spark, root)
    tstop = (dt.date.fromisoformat(a.today) - dt.timedelta(days=1)).isoformat()
    found = search.legacy_archive_search(a.legacy(), tstop=tstop)
    return found.select(
        "archive_file", "expnum", "nite", "date_obs", "filter", "exposure", "release_date", "md5sum", "filesize"
    )


def search_saved_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Both raw science searches over inventories saved as the archives answer, and read back from there."""
    a = Archive(spark, root)
    folder = scratch_folder(spark, "snapshots")
    snapshots.write_json_snapshot(a.table("remote_inventory"), f"{folder}/remote.json")
    snapshots.write_votable(a.table("legacy_inventory"), f"{folder}/legacy.vot")
    remote = inventories.remote_inventory_scan(snapshots.read_json_snapshot(spark, f"{folder}/remote.json"))
    legacy = inventories.legacy_inventory_scan(snapshots.read_votable(spark, f"{folder}/legacy.vot"))
    yesterday = (dt.date.fromisoformat(a.today) - dt.timedelta(days=1)).isoformat()
    columns = ["expnum", "nite", "filter", "exposure", "release_date", "filesize"]
    found = search.archive_search(remote, tstop=a.today).select(F.lit("remote").alias("service"), F.col("md5sum").alias("row_id"), *columns)
    old = search.legacy_archive_search(legacy, tstop=yesterday, limit=None)
    return found.union(old.select(F.lit("legacy"), "archive_file", *columns))


def dedup_exposures(spark: SparkSession, root: str) -> DataFrame:
    """One searched inventory row per exposure, with its row count."""
    return Archive(spark, root).candidates().select("expnum", "md5sum", "n_rows")


def default_release_day(a: Archive) -> str | None:
    """The latest release date, up to the snapshot date, among searched rows.

    One scalar parameter for the day-by-day fill; fetched to the driver.
    """
    row = a.search().where(F.col("release_date") <= F.lit(a.today).cast("date")).agg(F.max("release_date")).first()
    return None if row is None or row[0] is None else row[0].isoformat()


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def release_summary(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Nights, expnum range and row count of the search released on ``day`` or the next day."""
    a = Archive(spark, root)
    day = day or default_release_day(a) or a.today
    return search.release_summary(a.search(release=(day, _next_day(day))))


def missing_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Searched exposures neither held locally nor blocked."""
    a = Archive(spark, root)
    held = a.raw_inventory.select("expnum")
    out = reconcile.missing_exposures(a.candidates(), held, a.blocked)
    return out.select("expnum", "nite", "md5sum")


def missing_per_night(spark: SparkSession, root: str) -> DataFrame:
    """Per night, how many searched exposures are still missing."""
    return reconcile.missing_per_night(Archive(spark, root).missing())


def night_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Time and night from the log for every exposure the remote inventory offers."""
    a = Archive(spark, root)
    return reconcile.night_lookup(a.remote.select("expnum"), a.log)


def unique_match(spark: SparkSession, root: str) -> DataFrame:
    """The single remote inventory row of each logged exposure, or why there is none."""
    a = Archive(spark, root)
    requests = a.log.select(F.col("id").alias("expnum"))
    return reconcile.unique_match(requests, a.remote)


def retrieval_manifest(spark: SparkSession, root: str, source: str = "remote") -> DataFrame:
    """Source URL and target path for every missing exposure, from one source."""
    a = Archive(spark, root)
    wanted = missing_exposures(spark, root)
    inventory = a.legacy() if source == "legacy" else a.remote
    return reconcile.retrieval_manifest(wanted, source, inventory, today=a.today)


def _write_manifest(spark: SparkSession, manifest: DataFrame, name: str, store: TableStore | None) -> DataFrame:
    store = store or TableStore(spark, scratch_folder(spark, "manifests"))
    return store.replace(name, manifest)


def fill_manifest(a: Archive, **search_kwargs) -> DataFrame:
    """The fetch plan of a search: candidates, minus holdings and blocks, with URL and target."""
    return reconcile.fill_manifest(a.missing(**search_kwargs), a.log, REMOTE_BASE, TARGET_ROOT)


def archive_fill_manifest(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Fetch plan of the default search, written as a table and read back."""
    return _write_manifest(spark, fill_manifest(Archive(spark, root)), "archive_fill_manifest", store)


def night_fill_manifest(spark: SparkSession, root: str, day: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Fetch plan for one release day and the next; the day's summary is written beside it."""
    a = Archive(spark, root)
    day = day or default_release_day(a) or a.today
    window = (day, _next_day(day))
    store = store or TableStore(spark, scratch_folder(spark, "manifests"))
    summary = search.release_summary(a.candidates(release=window))
    store.replace("night_fill_summary", summary)
    return _write_manifest(spark, fill_manifest(a, release=window), "night_fill_manifest", store)


def proposal_fill_manifest(
    spark: SparkSession, root: str, propid: str = MAIN_SURVEY_PROPID, store: TableStore | None = None
) -> DataFrame:
    """Fetch plan for one observing proposal."""
    a = Archive(spark, root)
    return _write_manifest(spark, fill_manifest(a, propid=propid), "proposal_fill_manifest", store)


def inventory_export(spark: SparkSession, root: str, fmt: str = "csv", path: str | None = None) -> DataFrame:
    """Write the normalised remote inventory as a snapshot and read it back."""
    a = Archive(spark, root)
    df = a.remote.drop("original_filename")
    path = path or scratch_folder(spark, f"inventory-{fmt}")
    inventories.inventory_export(df, path, fmt)
    return inventories.read_inventory_export(spark, path, fmt, df.schema)


# Reference SQL of the jobs above (see the note in :mod:`skyledger.plans.archive`).

_WITH_SEARCH = f"WITH {SQL_REMOTE},\n{SQL_SEARCH}"
_WITH_CANDIDATES = f"{_WITH_SEARCH},\n{SQL_CANDIDATES}"
_URL = "'https://remote.example.org/api/retrieve/' || md5sum"
_TARGET = "CASE WHEN nite IS NOT NULL THEN '/arch/vol03/raw/' || printf('%08d', nite) || '/DECam_' || printf('%08d', expnum) || '.fits.fz' END"
_RELEASE_DAY = "(SELECT max(release_date) FROM search WHERE release_date <= DATE '2023-01-01')"

REMOTE_INVENTORY_SCAN_SQL = f"WITH {SQL_REMOTE}\nSELECT * FROM remote"

ARCHIVE_SEARCH_SQL = f"""{_WITH_SEARCH}
SELECT md5sum, expnum, nite, filter, exposure, proposal, release_date FROM search"""

DEDUP_EXPOSURES_SQL = f"""{_WITH_CANDIDATES}
SELECT expnum, md5sum, n_rows FROM candidates"""

MISSING_EXPOSURES_SQL = f"""{_WITH_CANDIDATES},
{SQL_RAW_KEYS},
{SQL_BLOCKED}
SELECT expnum, nite, md5sum FROM candidates
WHERE expnum NOT IN (SELECT number FROM raw_keys WHERE tree = 'raw' AND is_fits AND nite IS NOT NULL
                     AND number BETWEEN 100000 AND 100000000)
  AND expnum NOT IN (SELECT expnum FROM blocked)"""

MISSING_PER_NIGHT_SQL = f"""{_WITH_CANDIDATES},
{SQL_RAW_FILES},
{SQL_BLOCKED}
SELECT nite, count(*) AS n_missing, min(expnum) AS min_expnum, max(expnum) AS max_expnum
FROM candidates
WHERE expnum NOT IN (SELECT expnum FROM raw_files WHERE tree = 'raw')
  AND expnum NOT IN (SELECT expnum FROM blocked)
GROUP BY nite"""


def _fill_manifest_sql(extra: str) -> str:
    return f"""WITH {SQL_REMOTE},
search_all AS (SELECT * FROM ({SQL_SEARCH.replace('search AS (', '', 1)}),
search AS (SELECT * FROM search_all WHERE TRUE {extra}),
{SQL_CANDIDATES},
{SQL_RAW_FILES},
{SQL_BLOCKED},
{SQL_LOG_NIGHTS},
manifest AS (
    SELECT c.expnum, l.nite, c.md5sum FROM candidates c LEFT JOIN log_nights l USING (expnum)
    WHERE c.expnum NOT IN (SELECT expnum FROM raw_files WHERE tree = 'raw')
      AND c.expnum NOT IN (SELECT expnum FROM blocked)
)
SELECT expnum, nite, md5sum, {_URL} AS source_url, {_TARGET} AS target_path FROM manifest"""


ARCHIVE_FILL_MANIFEST_SQL = _fill_manifest_sql("")

PROPOSAL_FILL_MANIFEST_SQL = _fill_manifest_sql(f"AND trim(proposal) = '{MAIN_SURVEY_PROPID}'")

NIGHT_FILL_MANIFEST_SQL = _fill_manifest_sql(
    "AND release_date BETWEEN (SELECT max(release_date) FROM search_all WHERE release_date <= DATE '2023-01-01')"
    " AND (SELECT max(release_date) FROM search_all WHERE release_date <= DATE '2023-01-01') + INTERVAL 1 DAY"
)

RELEASE_SUMMARY_SQL = f"""{_WITH_SEARCH}
SELECT list_sort(list_distinct(list(nite))) AS nites, min(expnum) AS min_expnum, max(expnum) AS max_expnum,
       count(*) AS n_rows
FROM search WHERE release_date BETWEEN {_RELEASE_DAY} AND {_RELEASE_DAY} + INTERVAL 1 DAY"""

NIGHT_LOOKUP_SQL = f"""WITH {SQL_REMOTE},
{SQL_LOG_NIGHTS}
SELECT r.expnum, l.date, l.nite, l.date IS NOT NULL AS found,
       l.nite = CAST(strftime(CASE WHEN l.date = date_trunc('day', l.date) THEN l.date
                                   ELSE l.date - INTERVAL 12 HOUR END, '%Y%m%d') AS INTEGER) AS consistent
FROM (SELECT DISTINCT expnum FROM remote WHERE expnum IS NOT NULL) r LEFT JOIN log_nights l USING (expnum)"""

UNIQUE_MATCH_SQL = f"""WITH {SQL_REMOTE},
counts AS (SELECT expnum, count(*) AS n, min(md5sum) AS md5 FROM remote WHERE expnum IS NOT NULL GROUP BY expnum)
SELECT q.expnum,
       CASE WHEN c.n IS NULL THEN 'missing' WHEN c.n = 1 THEN 'unique' ELSE 'ambiguous' END AS status,
       CASE WHEN c.n = 1 THEN c.md5 END AS md5sum
FROM (SELECT DISTINCT CAST(id AS BIGINT) AS expnum FROM observing_log) q LEFT JOIN counts c USING (expnum)"""

RETRIEVAL_MANIFEST_SQL = f"""WITH missing AS ({MISSING_EXPOSURES_SQL}),
{SQL_REMOTE},
urls AS (SELECT expnum, min(md5sum) AS md5sum FROM remote WHERE expnum IS NOT NULL GROUP BY expnum)
SELECT m.expnum, m.nite, {_URL.replace('md5sum', 'u.md5sum')} AS source_url,
       {_TARGET.replace('nite', 'm.nite').replace('expnum', 'm.expnum')} AS target_path
FROM missing m LEFT JOIN urls u USING (expnum)"""

ID_LIST_SCAN_SQL = r"""SELECT DISTINCT v AS value, CAST(v AS BIGINT) AS id FROM (
    SELECT trim(regexp_replace(line, '#.*$', '')) AS v FROM id_lists WHERE list_name = 'blocklist')
WHERE regexp_matches(v, '^[0-9]+$')"""

LEGACY_INVENTORY_SCAN_SQL = r"""SELECT archive_file,
       CASE WHEN n BETWEEN 100000 AND 100000000 THEN n END AS expnum,
       CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS nite, md5sum, release_date, date_obs, filesize
FROM (SELECT *, TRY_CAST(regexp_extract(original_file, '(?:^|[/_])([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) AS n
      FROM legacy_inventory)"""

LEGACY_ARCHIVE_SEARCH_SQL = r"""SELECT archive_file, expnum, nite, date_obs, filter, exposure, release_date, md5sum, filesize
FROM (
    SELECT *, CAST(regexp_extract(original_file, 'DECam_([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) AS expnum,
           CAST(strftime(start_date, '%Y%m%d') AS INTEGER) AS nite
    FROM legacy_inventory
    WHERE lower(telescope) = 'ct4m' AND lower(instrument) = 'decam' AND lower(proctype) = 'raw'
      AND lower(obstype) = 'object' AND start_date >= DATE '2017-01-01'
      AND release_date BETWEEN DATE '2017-01-01' AND DATE '2022-12-31'
      AND substr(filter, 1, 1) IN ('u', 'g', 'r', 'i', 'z', 'Y')
      AND exposure >= 30 AND NOT isnan(exposure)
      AND regexp_matches(original_file, 'DECam_[0-9]+\.fits(\.fz)?$'))
WHERE expnum BETWEEN 100000 AND 100000000
ORDER BY date_obs, expnum, archive_file
LIMIT 250000"""

INVENTORY_EXPORT_SQL = REMOTE_INVENTORY_SCAN_SQL

SEARCH_SAVED_INVENTORIES_SQL = f"""SELECT 'remote' AS service, md5sum AS row_id, expnum, nite, filter, exposure, release_date, filesize
FROM (WITH {SQL_REMOTE},
{SQL_SEARCH}
SELECT * FROM search)
UNION ALL
SELECT 'legacy', archive_file, expnum, nite, filter, exposure, release_date, filesize FROM ({LEGACY_ARCHIVE_SEARCH_SQL})"""
