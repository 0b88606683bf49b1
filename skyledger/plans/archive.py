"""An archive folder and the derived frames most jobs share.

:class:`Archive` reads the input tables of one folder lazily and builds the
common intermediate frames (normalised inventories, exposure rows, the ledger
as registered from the listing) as DataFrames, so each job's plan is one lazy
Catalyst plan from the Parquet scans to its result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cards import keyword_value
from ..functions.sky import dms_to_degrees, hours_to_degrees, with_galactic
from ..operators import enrich, ledger, reconcile, search
from ..operators.inventory import raw_exposure_files, raw_inventory
from ..operators.tables import band_backfill
from ..sources import headers, idlists, inventories
from ..sources.archive import read_table
from ..sources.catalogs import object_catalog_scan, objects_with_keys
from ..sources.zeropoints import zeropoint_scan

# The archive's snapshot date: searches run up to it and releases after it
# are still proprietary.
TODAY = "2023-01-01"
TARGET_ROOT = "/arch/vol03/raw"
REMOTE_BASE = "https://remote.example.org"
MIRROR_BASE = "https://partner.example.org/raw"


class Archive:
    """Lazy access to the tables of one archive folder."""

    def __init__(self, spark: SparkSession, root: str, today: str = TODAY):
        self.spark = spark
        self.root = root
        self.today = today

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def listing(self) -> DataFrame:
        return self.table("file_listing")

    @property
    def log(self) -> DataFrame:
        return self.table("observing_log")

    @property
    def jobs(self) -> DataFrame:
        return self.table("proc_jobs")

    @property
    def qa(self) -> DataFrame:
        return self.table("qa_summary")

    @property
    def remote(self) -> DataFrame:
        return inventories.remote_inventory_scan(self.table("remote_inventory"))

    def legacy(self, night_from: str = "start_date") -> DataFrame:
        return inventories.legacy_inventory_scan(self.table("legacy_inventory"), night_from)

    @property
    def blocked(self) -> DataFrame:
        return idlists.blocked_ids(self.table("id_lists"))

    # Raw exposures.
    @property
    def raw_header_scan(self):
        return headers.exposure_header_scan(self.table("raw_headers"))

    @property
    def exposures_by_path(self) -> DataFrame:
        """One exposure row per readable raw header."""
        return enrich.exposure_enrich(self.raw_header_scan.rows)

    @property
    def exposures(self) -> DataFrame:
        """One exposure row per ``expnum``: the row of the smallest file path."""
        return enrich.one_exposure_per_expnum(self.exposures_by_path)

    def header_cards(self) -> DataFrame:
        """``(path, cards)``: the readable header the scan keeps for each file (the greatest card list)."""
        raw = self.table("raw_headers").where(F.col("cards").isNotNull() & F.col("read_error").isNull())
        return raw.groupBy("path").agg(F.max("cards").alias("cards"))

    @property
    def exposure_bands(self) -> DataFrame:
        """``(expnum, band)``: the band of each exposure, as in :attr:`exposures`, from two cards only.

        Jobs that need just the band (filling ledger bands, say) read the
        EXPNUM and FILTER cards of the header the scan would keep for each
        file, instead of parsing whole headers.
        """
        cards = F.col("cards")
        keyed = self.header_cards().select(
            "path",
            enrich.header_text_of_cards(cards, "EXPNUM").try_cast("bigint").alias("expnum"),
            enrich.filter_band(keyword_value(cards, "FILTER")).alias("band"),
        )
        return keyed.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(
            F.min_by("band", "path").alias("band")
        )

    def exposure_values(self, *columns: str) -> DataFrame:
        """``expnum`` and some columns of :attr:`exposures`, one row per exposure, read from their own cards.

        Values and types are those of whole parsed headers. ``ra`` and ``dec``
        are the position before it is rounded to ``radeg`` and ``decdeg``.
        """
        cards = F.col("cards")

        def text(keyword: str):
            return enrich.header_text_of_cards(cards, keyword)

        def number(keyword: str):
            value = text(keyword).try_cast("float")
            return F.when(~F.isnan(value), value)

        sky = {"ra": hours_to_degrees(text("RA")), "dec": dms_to_degrees(text("DEC"))}
        read = {
            "band": enrich.filter_band(keyword_value(cards, "FILTER")),
            "exptime": number("EXPTIME"),
            "zd": number("ZD"),
            "propid": text("PROPID"),
            "obstype": text("OBSTYPE"),
            "date_obs": text("DATE-OBS").try_cast("timestamp_ntz"),
        }
        placed = [c for c in columns if c not in read]
        rows = self.header_cards().select(
            "path",
            text("EXPNUM").try_cast("bigint").alias("expnum"),
            *[value.alias(c) for c, value in read.items() if c in columns],
            *[value.alias(c) for c, value in sky.items() if placed],
        )
        if "glat" in columns:
            rows = with_galactic(rows, "ra", "dec", "_glon", "_glat").withColumn("glat", F.col("_glat").cast("float"))
        if placed:
            rows = rows.withColumns({"radeg": F.col("ra").cast("float"), "decdeg": F.col("dec").cast("float")})
        best = rows.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(F.min_by(F.struct(*columns), F.col("path")).alias("_row"))
        return best.select("expnum", "_row.*")

    @property
    def exposure_summary(self) -> DataFrame:
        """The exposure columns the selections and calibrations use."""
        return self.exposure_values("band", "exptime", "zd", "propid", "radeg", "decdeg", "glat")

    @property
    def raw_inventory(self) -> DataFrame:
        return raw_inventory(self.listing)

    @property
    def held(self) -> DataFrame:
        return reconcile.held_expnums(self.listing)

    # Searches.
    def search(self, **kwargs) -> DataFrame:
        kwargs.setdefault("tstop", self.today)
        return search.archive_search(self.remote, **kwargs)

    def candidates(self, **kwargs) -> DataFrame:
        """The search, one row per exposure (lowest checksum)."""
        return reconcile.dedup_exposures(self.search(**kwargs))

    def missing(self, **kwargs) -> DataFrame:
        """Candidates not held locally (any strictly named raw file) and not blocked."""
        return reconcile.missing_exposures(self.candidates(**kwargs), self.held, self.blocked)

    # The ledger of processed products, registered from the listing.
    @property
    def completed(self) -> DataFrame:
        return ledger.completed_jobs(self.jobs)

    @cached_property
    def registered(self) -> tuple[DataFrame, DataFrame]:
        empty = self.spark.createDataFrame([], "expnum bigint")
        work = ledger.unarchived_jobs(self.completed, empty)
        return ledger.register_products(self.listing, work)

    @property
    def ledger(self) -> DataFrame:
        """Products of finished jobs as registered into an empty ledger, bands filled from exposures."""
        rows, _ = self.registered
        return band_backfill(rows, self.exposure_bands)

    # Products loaded from the ledger.
    @property
    def image_headers(self):
        return headers.image_header_scan(self.table("image_headers"))

    @property
    def images(self) -> DataFrame:
        """Image rows of ledger ``immask`` files with a readable header."""
        files = ledger.ledger_paths(self.ledger).where(F.col("filetype") == "immask").select(
            F.col("filepath").alias("path")
        )
        found = self.image_headers.rows.join(files, "path", "left_semi")
        return enrich.image_enrich(found)

    @property
    def zeropoint_rows(self) -> DataFrame:
        return zeropoint_scan(self.table("zeropoint_rows"))

    @property
    def zeropoints(self) -> DataFrame:
        """Zeropoint rows of ledger ``allzp`` files that pass their checks."""
        files = self.ledger.where(F.col("filetype") == "allzp").select(F.col("filename").alias("source_file"))
        rows = self.zeropoint_rows.join(files, "source_file", "left_semi")
        return enrich.zeropoint_conform(rows).rows

    @property
    def object_scan(self):
        return object_catalog_scan(self.table("catalog_objects"), self.table("catalog_headers"))

    @property
    def object_keys(self):
        """Detections with the four header values object rows need."""
        return objects_with_keys(self.table("catalog_objects"), self.table("catalog_headers"))

    @property
    def raw_files(self) -> DataFrame:
        return raw_exposure_files(self.listing, "raw")


# Reference SQL. Each job below states its result a second time as one DuckDB
# statement over the folder's tables (registered as views under their names),
# written from the job's definition rather than from the Spark code, so the
# two can be compared. These fragments are the common table expressions the
# statements share; ``{card}`` stands for one FITS card.

SQL_CARD_VALUE = r"""(CASE WHEN starts_with(ltrim(substr({card}, 11)), '''')
      THEN rtrim(replace(regexp_extract(ltrim(substr({card}, 11)), '^''((?:[^'']|'''')*)''', 1), '''''', ''''))
      WHEN regexp_matches(trim(regexp_extract(substr({card}, 11), '^([^/]*)', 1)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[Dd][+-]?[0-9]+$')
      THEN translate(trim(regexp_extract(substr({card}, 11), '^([^/]*)', 1)), 'Dd', 'EE')
      ELSE trim(regexp_extract(substr({card}, 11), '^([^/]*)', 1)) END)"""


def sql_header_value(cards: str, keyword: str) -> str:
    """DuckDB text of the last value card of ``keyword`` in the card list ``cards``, blank as null."""
    last = f"list_filter({cards}, lambda c: trim(substr(c, 1, 8)) = '{keyword}' AND substr(c, 9, 2) = '= ')[-1]"
    return f"nullif(trim({SQL_CARD_VALUE.format(card=last)}), '')"


SQL_RAW_FILES = r"""raw_files AS (
    SELECT path, length, is_link, target_exists, root_rank, tree,
           CAST(regexp_extract(path, '/DECam_([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) AS expnum,
           CAST(regexp_extract(path, '/([0-9]{8})/(src/)?[^/]+$', 1) AS INTEGER) AS nite,
           regexp_matches(path, '/src/[^/]+$') AS in_src,
           regexp_extract(path, '[^/]+$') AS name
    FROM file_listing
    WHERE NOT is_dir
      AND regexp_matches(path, '/[0-9]{8}/(src/)?DECam_[0-9]+\.fits(\.fz)?$')
      AND CAST(regexp_extract(path, '/DECam_([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) BETWEEN 100000 AND 100000000
    QUALIFY row_number() OVER (PARTITION BY path, tree ORDER BY modified DESC, coalesce(length, -1) DESC,
                                  is_link, target_exists DESC, root_rank, tree) = 1
)"""

SQL_LOG_NIGHTS = r"""log_nights AS (
    SELECT CAST(id AS BIGINT) AS expnum, min(date) AS date,
           CAST(strftime(min(date) - INTERVAL 12 HOUR, '%Y%m%d') AS INTEGER) AS nite
    FROM observing_log GROUP BY 1
)"""

SQL_REMOTE = r"""remote AS (
    SELECT md5sum,
           CASE WHEN n BETWEEN 100000 AND 100000000 THEN n END AS expnum,
           CAST(strftime(caldat, '%Y%m%d') AS INTEGER) AS nite,
           ifilter AS filter, ra_min AS ra, dec_min AS dec,
           CASE WHEN isnan(exposure) THEN NULL ELSE exposure END AS exposure,
           proc_type, obs_type, proposal, release_date, caldat, filesize, instrument
    FROM (SELECT *, TRY_CAST(regexp_extract(original_filename, '(?:^|[/_])([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) AS n
          FROM remote_inventory)
)"""

SQL_SEARCH = r"""search AS (
    SELECT * FROM remote
    WHERE (instrument IS NULL OR instrument = 'decam') AND obs_type = 'object' AND proc_type = 'raw'
      AND caldat BETWEEN DATE '2012-11-01' AND DATE '2023-01-01'
      AND exposure BETWEEN 30 AND 10000
      AND (starts_with(filter, 'u') OR starts_with(filter, 'g') OR starts_with(filter, 'r')
           OR starts_with(filter, 'i') OR starts_with(filter, 'z') OR starts_with(filter, 'Y'))
)"""

SQL_CANDIDATES = r"""candidates AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY expnum ORDER BY md5sum) AS rn,
               count(*) OVER (PARTITION BY expnum) AS n_rows
        FROM search WHERE expnum IS NOT NULL)
    WHERE rn = 1
)"""

SQL_BLOCKED = r"""blocked AS (
    SELECT DISTINCT CAST(v AS BIGINT) AS expnum FROM (
        SELECT trim(regexp_replace(line, '#.*$', '')) AS v FROM id_lists WHERE list_name = 'blocklist')
    WHERE regexp_matches(v, '^[0-9]+$')
)"""

SQL_RAW_KEYS = r"""raw_keys AS (
    SELECT path, tree,
           regexp_matches(name, '\.fits(\.fz)?$') AS is_fits,
           TRY_CAST(regexp_extract(name, '(?:^|_)([0-9]+)\.fits(\.fz)?$', 1) AS BIGINT) AS number,
           length(path) - length(replace(path, '/', '')) AS slashes,
           CASE WHEN regexp_matches(path, '/([0-9]{8})/(src/)?[^/]+$')
                 AND length(path) - length(replace(path, '/', '')) >= 2
                THEN CAST(regexp_extract(path, '/([0-9]{8})/(src/)?[^/]+$', 1) AS INTEGER) END AS nite
    FROM (SELECT path, tree, regexp_extract(path, '[^/]*$') AS name FROM file_listing WHERE NOT is_dir)
)"""

# The exposure table's columns used by the selections: one row per exposure,
# from the readable raw header of the smallest path.
SQL_EXPOSURES = (
    r"""headers AS (
    SELECT path, cards FROM (
        SELECT path, cards, row_number() OVER (PARTITION BY path ORDER BY cards DESC) AS rn
        FROM raw_headers WHERE cards IS NOT NULL AND read_error IS NULL)
    WHERE rn = 1
),
exposure_rows AS (
    SELECT path,
           TRY_CAST(""" + sql_header_value("cards", "EXPNUM") + r""" AS BIGINT) AS expnum,
           """ + sql_header_value("cards", "FILTER") + r""" AS filter,
           TRY_CAST(""" + sql_header_value("cards", "EXPTIME") + r""" AS DOUBLE) AS exptime,
           """ + sql_header_value("cards", "PROPID") + r""" AS propid,
           """ + sql_header_value("cards", "RA") + r""" AS ra_text,
           """ + sql_header_value("cards", "DEC") + r""" AS dec_text,
           TRY_CAST(""" + sql_header_value("cards", "DATE-OBS") + r""" AS TIMESTAMP) AS date_obs,
           TRY_CAST(""" + sql_header_value("cards", "ZD") + r""" AS DOUBLE) AS zd
    FROM headers
),
exposure_sky AS (
    SELECT *,
           CASE WHEN regexp_matches(ra_text, '^\s*[+-]?\s*[0-9]+(\.[0-9]*)?:[0-9]+(\.[0-9]*)?:[0-9]+(\.[0-9]*)?\s*$')
                THEN 15 * (CASE WHEN starts_with(ltrim(ra_text), '-') THEN -1 ELSE 1 END)
                     * (abs(CAST(regexp_extract(ra_text, '([0-9.]+):', 1) AS DOUBLE))
                        + CAST(regexp_extract(ra_text, ':([0-9.]+):', 1) AS DOUBLE) / 60
                        + CAST(regexp_extract(ra_text, ':([0-9.]+)\s*$', 1) AS DOUBLE) / 3600) END AS radeg,
           CASE WHEN regexp_matches(dec_text, '^\s*[+-]?\s*[0-9]+(\.[0-9]*)?:[0-9]+(\.[0-9]*)?:[0-9]+(\.[0-9]*)?\s*$')
                THEN (CASE WHEN starts_with(ltrim(dec_text), '-') THEN -1 ELSE 1 END)
                     * (abs(CAST(regexp_extract(dec_text, '([0-9.]+):', 1) AS DOUBLE))
                        + CAST(regexp_extract(dec_text, ':([0-9.]+):', 1) AS DOUBLE) / 60
                        + CAST(regexp_extract(dec_text, ':([0-9.]+)\s*$', 1) AS DOUBLE) / 3600) END AS decdeg,
           CASE filter WHEN 'u DECam c0006 3500.0 1000.0' THEN 'u'
                       WHEN 'g DECam SDSS c0001 4720.0 1520.0' THEN 'g'
                       WHEN 'r DECam SDSS c0002 6415.0 1480.0' THEN 'r'
                       WHEN 'i DECam SDSS c0003 7835.0 1470.0' THEN 'i'
                       WHEN 'z DECam SDSS c0004 9260.0 1520.0' THEN 'z'
                       WHEN 'Y DECam c0005 10095.0 1130.0' THEN 'Y'
                       WHEN 'VR DECam c0007 6300.0 2600.0' THEN 'VR'
                       WHEN 'N964 DECam c0008 9645.0 94.0' THEN 'N964'
                       WHEN 'solid plate 0.0 0.0' THEN 'block'
                       WHEN 'pinhole plate 0.0 0.0' THEN 'pin'
                       WHEN 'Empty 0.0 0.0' THEN 'empty' END AS band
    FROM exposure_rows
),
exposure_gal AS (
    SELECT *,
           CASE WHEN radeg IS NOT NULL AND decdeg IS NOT NULL THEN
           degrees(asin(greatest(-1, least(1, sin(radians(decdeg)) * sin(radians(27.12825))
               + cos(radians(decdeg)) * cos(radians(27.12825)) * cos(radians(radeg - 192.85948)))))) END AS glat
    FROM exposure_sky
),
exposures AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY expnum ORDER BY path) AS rn FROM exposure_gal
        WHERE expnum IS NOT NULL)
    WHERE rn = 1
)"""
)

# Ledger fields parsed from product file paths (``products`` over ``product_files(path)``).
SQL_PRODUCT_FIELDS = r"""products AS (
    SELECT path AS file_path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS path,
           regexp_replace(name, '\.fz$', '') AS filename,
           CASE WHEN ok AND zp THEN CAST(regexp_extract(name, '^Merg_allZP_D([0-9]{8})', 1) AS BIGINT)
                WHEN ok THEN CAST(regexp_extract(name, '^D([0-9]{8})_', 1) AS BIGINT) END AS expnum,
           CASE WHEN ok AND zp THEN -1
                WHEN ok THEN CAST(regexp_extract(name, '^D[0-9]{8}_[^_]+_([0-9]+)_', 1) AS INTEGER) END AS ccdnum,
           CASE WHEN ok AND NOT zp THEN regexp_extract(name, '^D[0-9]{8}_([^_]+)_', 1) END AS band,
           CASE WHEN ok THEN CAST(regexp_extract(name, '_r([0-9]+)p[0-9]+[_.]', 1) AS INTEGER) END AS reqnum,
           CASE WHEN ok THEN CAST(regexp_extract(name, '_r[0-9]+p([0-9]+)[_.]', 1) AS INTEGER) END AS attnum,
           CASE WHEN ok AND zp THEN 'allzp' WHEN ok AND ends_with(name, '.psf') THEN 'psfex'
                WHEN ok THEN regexp_extract(name, '^D[0-9]{8}_[^_]+_[0-9]+_r[0-9]+p[0-9]+_([^.]+)\.', 1) END AS filetype,
           CASE WHEN ends_with(name, '.fz') THEN '.fz' ELSE '' END AS compression,
           CASE WHEN NOT ext_ok THEN 'unknown extension'
                WHEN NOT ok THEN 'name does not follow a product pattern' END AS error
    FROM (
        SELECT *, ext_ok AND (zp OR std) AS ok FROM (
            SELECT path, name,
                   regexp_matches(name, '\.(fz|fits|csv|psf)$') AS ext_ok,
                   regexp_matches(name, '^Merg_allZP_D[0-9]{8}_r[0-9]+p[0-9]+\.csv$') AS zp,
                   regexp_matches(name, '^D[0-9]{8}_[^_]+_[0-9]+_r[0-9]+p[0-9]+_[^.]+\..*$') AS std
            FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM product_files)))
)"""

SQL_DONE_JOBS = r"""done_jobs AS (
    SELECT DISTINCT CAST(trim(jobid) AS BIGINT) AS expnum FROM proc_jobs
    WHERE status = 'done' AND regexp_matches(trim(jobid), '^[0-9]+$')
)"""

# The ledger a first registration builds: products of finished jobs in their
# preferred directories, one row per file name, bands filled from exposures.
SQL_LEDGER = (
    r"""pdirs AS (
    SELECT * FROM (
        SELECT CAST(regexp_extract(path, '/[0-9]*00/([0-9]+)$', 1) AS BIGINT) AS expnum, path,
               row_number() OVER (PARTITION BY CAST(regexp_extract(path, '/[0-9]*00/([0-9]+)$', 1) AS BIGINT)
                                  ORDER BY root_rank, path) AS rn
        FROM file_listing WHERE is_dir AND tree = 'product' AND regexp_matches(path, '/[0-9]*00/[0-9]+$'))
    WHERE rn = 1
),
"""
    + SQL_DONE_JOBS
    + r""",
product_files AS (
    SELECT DISTINCT f.path FROM file_listing f
    JOIN pdirs d ON regexp_extract(f.path, '^(.*)/[^/]*$', 1) = d.path
    WHERE NOT f.is_dir AND f.tree = 'product' AND d.expnum IN (SELECT expnum FROM done_jobs)
      AND regexp_matches(regexp_extract(f.path, '[^/]*$'),
          '^(D[0-9]{8}_.*_immask\.fits\.fz|D[0-9]{8}_.*_fullcat\.fits|D[0-9]{8}_.*_sextractorPSFEX\.psf|Merg_allZP_D[0-9]{8}_.*\.csv)$')
),
"""
    + SQL_PRODUCT_FIELDS
    + r""",
registered AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT filename, path, compression, expnum, ccdnum, band, reqnum, attnum, filetype,
               row_number() OVER (PARTITION BY filename ORDER BY path, compression, expnum, ccdnum, band, reqnum, attnum, filetype) AS rn
        FROM products WHERE error IS NULL)
    WHERE rn = 1
),
"""
    + SQL_EXPOSURES
    + r""",
ledger AS (
    SELECT r.filename, r.path, r.compression, r.expnum, r.ccdnum, coalesce(r.band, b.band) AS band, r.reqnum,
           r.attnum, r.filetype, 'processed' AS status,
           r.path || '/' || r.filename || r.compression AS filepath
    FROM registered r LEFT JOIN (SELECT expnum, min(band) AS band FROM exposures GROUP BY expnum) b USING (expnum)
)"""
)


def sql_healpix_ring(lon: str, lat: str, nside: int) -> str:
    """DuckDB expression: RING pixel of ``(lon, lat)`` in degrees at ``nside``; -1 for a null position."""
    n = nside
    z = f"sin(radians({lat}))"
    tt = f"((((radians({lon}) % (2 * pi())) + 2 * pi()) % (2 * pi())) / (pi() / 2))"
    jp_e = f"CAST(floor({n} * (0.5 + {tt}) - {n} * {z} * 0.75) AS BIGINT)"
    jm_e = f"CAST(floor({n} * (0.5 + {tt}) + {n} * {z} * 0.75) AS BIGINT)"
    ir_e = f"({n} + 1 + {jp_e} - {jm_e})"
    ip_e = f"((CAST(floor(({jp_e} + {jm_e} - {n} + (1 - ({ir_e} % 2)) + 1) / 2.0) AS BIGINT) % {4 * n} + {4 * n}) % {4 * n})"
    equatorial = f"({2 * n * (n - 1)} + {4 * n} * ({ir_e} - 1) + {ip_e})"
    tp = f"({tt} - floor({tt}))"
    tmp = f"({n} * sqrt(3 * (1 - abs({z}))))"
    pir = f"(CAST(floor({tp} * {tmp}) AS BIGINT) + CAST(floor((1 - {tp}) * {tmp}) AS BIGINT) + 1)"
    pip = f"(CAST(floor({tt} * {pir}) AS BIGINT) % (4 * {pir}))"
    north = f"(2 * {pir} * ({pir} - 1) + {pip})"
    south = f"({12 * n * n} - 2 * {pir} * ({pir} + 1) + {pip})"
    return (
        f"(CASE WHEN {lon} IS NULL OR {lat} IS NULL THEN -1 WHEN abs({z}) <= 2.0 / 3 THEN {equatorial} "
        f"WHEN {z} > 0 THEN {north} ELSE {south} END)"
    )


def sql_header_maps(heads: str, drop_blank_eq: bool = False, with_path: bool = True) -> str:
    """DuckDB CTEs ending in ``header_maps(path, header)`` over ``heads(path, cards)``.

    Cards are unnested with their position; a CONTINUE card extends the value
    card before it while every piece so far ends with ``&``; a repeated
    keyword keeps its last value.
    """
    blank = "AND NOT regexp_matches(c, '^\\s*=')" if drop_blank_eq else ""
    extra = (
        "UNION ALL SELECT path, 'FILEPATH', path, 1000000000 FROM header_paths "
        "UNION ALL SELECT path, 'FILENAME', regexp_replace(regexp_extract(path, '[^/]*$'), '\\.fz$', ''), 1000000001 "
        "FROM header_paths"
        if with_path
        else ""
    )
    return f"""header_paths AS (SELECT DISTINCT path FROM {heads}),
card_rows AS (SELECT path, unnest(cards) AS c, generate_subscripts(cards, 1) AS i FROM {heads}),
card_parts AS (
    SELECT path, i, trim(substr(c, 1, 8)) AS k, {SQL_CARD_VALUE.format(card='c')} AS v,
           substr(c, 9, 2) = '= ' AND trim(substr(c, 1, 8)) NOT IN ('COMMENT', 'HISTORY', '', 'END', 'CONTINUE') {blank}
               AS is_value,
           trim(substr(c, 1, 8)) = 'CONTINUE' AS is_cont
    FROM card_rows
),
card_groups AS (
    SELECT *, sum(CASE WHEN is_value THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY i) AS g
    FROM card_parts WHERE is_value OR is_cont
),
card_chain AS (
    SELECT *, coalesce(bool_and(ends_with(v, '&')) OVER (PARTITION BY path, g ORDER BY i
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS included
    FROM card_groups WHERE g > 0
),
card_pieces AS (
    SELECT *, lead(included) OVER (PARTITION BY path, g ORDER BY i) AS next_included
    FROM card_chain WHERE included
),
card_values AS (
    SELECT path, g, first(k ORDER BY i) AS k, min(i) AS i,
           string_agg(CASE WHEN coalesce(next_included, false) THEN v[1:-2] ELSE v END, '' ORDER BY i) AS v
    FROM card_pieces GROUP BY path, g
),
card_entries AS (
    SELECT path, k, v, i FROM card_values
    WHERE NOT (k IN ('FILEPATH', 'FILENAME') AND {str(with_path).upper()})
    {extra}
),
header_maps AS (
    SELECT p.path, coalesce(m.header, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS header FROM header_paths p LEFT JOIN (
        SELECT path, map_from_entries(list({{'k': k, 'v': v}} ORDER BY i)) AS header FROM (
            SELECT * FROM card_entries QUALIFY row_number() OVER (PARTITION BY path, k ORDER BY i DESC) = 1)
        GROUP BY path) m USING (path)
)"""
