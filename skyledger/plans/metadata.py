"""Jobs over file metadata: parsed headers, enriched rows, sky positions and calibrations.

Each job reads the archive folder ``root`` and returns one lazy DataFrame.
Header parsing and enrichment are narrow projections; the only shuffles are
the one-row-per-key choices and the joins of calibrations and detections to
their exposures and headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nights import assign_night_column
from ..functions.sky import (
    dms_to_degrees,
    hours_to_degrees,
    with_galactic,
    with_healpix_ring,
    with_healpix_ring_centre,
)
from ..operators import enrich
from ..operators.ledger import catalog_object_counts as _catalog_object_counts
from ..sources.sql import sql_scan as _sql_scan
from .archive import SQL_EXPOSURES, Archive, sql_header_maps, sql_header_value, sql_healpix_ring

HEALPIX_NSIDE = enrich.HEALPIX_NSIDE


def exposure_header_scan(spark: SparkSession, root: str) -> DataFrame:
    """``(path, header)``: one keyword map per readable raw header (repeated reads collapsed)."""
    return Archive(spark, root).raw_header_scan.rows


def exposure_header_errors(spark: SparkSession, root: str) -> DataFrame:
    """``(path, error)`` of raw header rows that could not be read."""
    return Archive(spark, root).raw_header_scan.errors


def image_header_scan(spark: SparkSession, root: str) -> DataFrame:
    """``(path, header)``: one keyword map per readable image ``SCI`` header."""
    return Archive(spark, root).image_headers.rows


def object_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Detections with the keyword map of their catalog's embedded header."""
    rows = Archive(spark, root).object_scan.rows
    return rows.select("catalog", "number", "alphawin_j2000", "deltawin_j2000", "flux_aper", "fluxerr_aper", "header")


def zeropoint_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every merged zeropoint row, with its file's base name."""
    return Archive(spark, root).zeropoint_rows


def exposure_enrich(spark: SparkSession, root: str) -> DataFrame:
    """One exposure row per exposure, from the raw header of its smallest path."""
    return Archive(spark, root).exposures.select(
        "expnum", "nite", "date_obs", "band", "field", "radeg", "decdeg", "hpix", "glon", "glat", "exptime",
        "propid", "filetype",
    )


def image_enrich(spark: SparkSession, root: str) -> DataFrame:
    """One image row per readable ``SCI`` header."""
    return enrich.image_enrich(Archive(spark, root).image_headers.rows).select(
        "filename", "expnum", "ccdnum", "ccdname", "band", "airmass", "naxis1", "naxis2", "ra_cent", "dec_cent",
        "filetype",
    )


def zeropoint_conform(spark: SparkSession, root: str) -> DataFrame:
    """Zeropoint table rows of every merged zeropoint row whose ids agree with its catalog name."""
    return enrich.zeropoint_conform(Archive(spark, root).zeropoint_rows).rows


def zeropoint_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Merged zeropoint rows whose ids disagree with their catalog name, with the reason."""
    return enrich.zeropoint_conform(Archive(spark, root).zeropoint_rows).errors


def object_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Object table rows of every catalog whose detections all carry twelve apertures."""
    a = Archive(spark, root)
    scanned = enrich.loadable_objects(a.table("catalog_objects"), a.table("catalog_headers"))
    return enrich.object_rows(scanned).select(
        "filename", "object_number", "expnum", "ccdnum", "nite", "band", "reqnum", "attnum", "ra", "dec",
        "flux_aper_1", "flux_aper_12", "fluxerr_aper_1",
    )


def failed_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Catalogs that cannot be flattened, with their object counts and reason."""
    return enrich.object_flatten(Archive(spark, root).object_keys.rows).errors


def effective_zeropoint(spark: SparkSession, root: str) -> DataFrame:
    """Zeropoints corrected for exposure time and extinction, per conformed zeropoint row."""
    a = Archive(spark, root)
    zps = enrich.zeropoint_conform(a.zeropoint_rows).rows
    return enrich.effective_zeropoint(zps, a.exposure_summary)


def _sky(a: Archive) -> DataFrame:
    """``(path, radeg, decdeg)`` of each readable raw header, in double precision."""
    cards = F.col("cards")
    return a.header_cards().select(
        "path",
        hours_to_degrees(enrich.header_text_of_cards(cards, "RA")).alias("radeg"),
        dms_to_degrees(enrich.header_text_of_cards(cards, "DEC")).alias("decdeg"),
    )


def sky_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Pointing of each raw header in decimal degrees."""
    return _sky(Archive(spark, root))


def galactic_coords(spark: SparkSession, root: str) -> DataFrame:
    """Galactic longitude and latitude of each raw header's pointing."""
    sky = with_galactic(_sky(Archive(spark, root)), "radeg", "decdeg")
    return sky.select("path", "glon", "glat")


def healpix_index(spark: SparkSession, root: str, nside: int = HEALPIX_NSIDE) -> DataFrame:
    """HEALPix RING pixel of each raw header's pointing (-1 without one)."""
    sky = with_healpix_ring(_sky(Archive(spark, root)), nside, "radeg", "decdeg")
    return sky.select("path", "hpix")


def healpix_centres(spark: SparkSession, root: str, nside: int = HEALPIX_NSIDE) -> DataFrame:
    """Centre of every RING pixel that holds an exposure pointing."""
    # Keep pointings before computing pixels: a filter on the pixel would be
    # pushed below its arithmetic and repeat it.
    sky = _sky(Archive(spark, root)).where(F.col("radeg").isNotNull() & F.col("decdeg").isNotNull())
    pixels = with_healpix_ring(sky, nside, "radeg", "decdeg").select("hpix").distinct()
    return with_healpix_ring_centre(pixels, nside, "hpix")


def assign_night(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Observing night of every observing-log row."""
    log = Archive(spark, root).log
    night = assign_night_column(F.col("date"), log.schema["date"].dataType, exact)
    return log.select(F.col("id").cast("bigint").alias("id"), "date", night.alias("nite"))


def catalog_object_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detections per catalog file, its exposure, and whether the catalog would load."""
    a = Archive(spark, root)
    return _catalog_object_counts(a.table("catalog_objects"), a.table("catalog_headers"))


# A caller query over the exposure table and the external quality table:
# the mean effective depth and seeing of each band's exposures.
EXPOSURE_DEPTH_SQL = """
SELECT e.band,
       count(*) AS n_exposures,
       avg(q.t_eff) AS mean_t_eff,
       avg(q.fwhm) AS mean_fwhm
FROM exposure e
JOIN qa_summary q ON q.expnum = e.expnum
WHERE q.t_eff IS NOT NULL
GROUP BY e.band
"""


def sql_scan(spark: SparkSession, root: str, query: str = EXPOSURE_DEPTH_SQL) -> DataFrame:
    """Result of caller SQL over the exposure table and the quality table."""
    a = Archive(spark, root)
    return _sql_scan(spark, query, {"exposure": a.exposure_summary, "qa_summary": a.qa})


# Reference SQL of the jobs above (see the note in :mod:`skyledger.plans.archive`).

ASSIGN_NIGHT_SQL = r"""SELECT CAST(id AS BIGINT) AS id, date,
       CAST(strftime(CASE WHEN date = date_trunc('day', date) THEN date ELSE date - INTERVAL 12 HOUR END, '%Y%m%d')
            AS INTEGER) AS nite
FROM observing_log"""

SKY_DEGREES_SQL = f"WITH {SQL_EXPOSURES}\nSELECT path, radeg, decdeg FROM exposure_sky"

GALACTIC_COORDS_SQL = f"""WITH {SQL_EXPOSURES}
SELECT path,
       CASE WHEN radeg IS NOT NULL AND decdeg IS NOT NULL THEN
           ((122.93192 - degrees(atan2(cos(radians(decdeg)) * sin(radians(radeg - 192.85948)),
                sin(radians(decdeg)) * cos(radians(27.12825))
                - cos(radians(decdeg)) * sin(radians(27.12825)) * cos(radians(radeg - 192.85948))))) % 360 + 360) % 360
       END AS glon,
       glat
FROM exposure_gal"""

ZEROPOINT_SCAN_SQL = r"""SELECT source_file, filename, CAST(expnum AS BIGINT) AS expnum, CAST(ccdnum AS INTEGER) AS ccdnum,
       CASE WHEN isnan(newzp) THEN NULL ELSE newzp END AS newzp,
       CASE WHEN isnan(newzprms) THEN NULL ELSE newzprms END AS newzprms,
       CAST(newzpflag AS INTEGER) AS newzpflag
FROM zeropoint_rows"""

ZEROPOINT_ROWS_SQL_FRAGMENT = r"""zp AS (
    SELECT source_file AS filename, filename AS catalogname, CAST(expnum AS BIGINT) AS expnum,
           CAST(ccdnum AS INTEGER) AS ccdnum,
           CAST(CASE WHEN isnan(newzp) THEN NULL ELSE newzp END AS FLOAT) AS mag_zero,
           CAST(CASE WHEN isnan(newzprms) THEN NULL ELSE newzprms END AS FLOAT) AS sigma_mag_zero,
           CAST(newzpflag AS INTEGER) AS flag,
           regexp_extract(filename, '^D[0-9]{8}_([^_]+)_', 1) AS band, 'expCalib' AS source
    FROM zeropoint_rows
    WHERE regexp_matches(filename, '\.(fz|fits|csv|psf)$')
      AND regexp_matches(filename, '^D[0-9]{8}_[^_]+_[0-9]+_r[0-9]+p[0-9]+_[^.]+\..*$')
      AND expnum = CAST(regexp_extract(filename, '^D([0-9]{8})_', 1) AS BIGINT)
      AND ccdnum = CAST(regexp_extract(filename, '^D[0-9]{8}_[^_]+_([0-9]+)_', 1) AS INTEGER)
)"""

ZEROPOINT_CONFORM_SQL = f"WITH {ZEROPOINT_ROWS_SQL_FRAGMENT}\nSELECT * FROM zp"

EFFECTIVE_ZEROPOINT_SQL = f"""WITH {ZEROPOINT_ROWS_SQL_FRAGMENT},
{SQL_EXPOSURES}
SELECT z.catalogname, z.expnum, z.ccdnum, z.band,
       CASE WHEN CAST(CAST(e.exptime AS FLOAT) AS DOUBLE) > 0 THEN
           CAST(z.mag_zero AS DOUBLE) + 2.5 * log10(CAST(CAST(e.exptime AS FLOAT) AS DOUBLE))
           - (CASE z.band WHEN 'u' THEN 0.436 WHEN 'g' THEN 0.192 WHEN 'r' THEN 0.097 WHEN 'i' THEN 0.071
                          WHEN 'z' THEN 0.083 WHEN 'Y' THEN 0.067 END)
             / cos(radians(CAST(CAST(e.zd AS FLOAT) AS DOUBLE)))
       END AS eff_mag_zero
FROM zp z JOIN exposures e USING (expnum)"""

CATALOG_OBJECT_COUNTS_SQL = r"""WITH counts AS (
    SELECT catalog, count(*) AS n_objects,
           count(*) FILTER (WHERE coalesce(len(flux_aper) <> 12, true)) AS n_bad
    FROM catalog_objects GROUP BY catalog
),
heads AS (
    SELECT path AS catalog,
           TRY_CAST(""" + sql_header_value("list_filter(cards, lambda c: NOT regexp_matches(c, '^\\s*='))", "EXPNUM") + r""" AS BIGINT) AS expnum
    FROM catalog_headers
)
SELECT c.catalog, h.expnum, c.n_objects, c.n_bad, c.n_bad = 0 AND h.catalog IS NOT NULL AS loadable
FROM counts c LEFT JOIN heads h USING (catalog)"""

SQL_SCAN_SQL = f"""WITH {SQL_EXPOSURES}
SELECT e.band, count(*) AS n_exposures, avg(q.t_eff) AS mean_t_eff, avg(q.fwhm) AS mean_fwhm
FROM exposures e JOIN qa_summary q ON q.expnum = e.expnum
WHERE q.t_eff IS NOT NULL
GROUP BY e.band"""

HEALPIX_INDEX_SQL = f"""WITH {SQL_EXPOSURES}
SELECT path, {sql_healpix_ring('radeg', 'decdeg', HEALPIX_NSIDE)} AS hpix FROM exposure_sky"""

EXPOSURE_ENRICH_SQL = f"""WITH {SQL_EXPOSURES}
SELECT expnum,
       CAST(strftime(CASE WHEN date_obs = date_trunc('day', date_obs) THEN date_obs
                          ELSE date_obs - INTERVAL 12 HOUR END, '%Y%m%d') AS INTEGER) AS nite,
       date_obs, band,
       substr(nullif(split_part(trim({sql_header_value('cards', 'SEQID')}), ' ', 1), ''), 1, 30) AS field,
       CAST(radeg AS FLOAT) AS radeg, CAST(decdeg AS FLOAT) AS decdeg,
       {sql_healpix_ring('radeg', 'decdeg', HEALPIX_NSIDE)} AS hpix,
       CAST(CASE WHEN radeg IS NOT NULL AND decdeg IS NOT NULL THEN
           ((122.93192 - degrees(atan2(cos(radians(decdeg)) * sin(radians(radeg - 192.85948)),
                sin(radians(decdeg)) * cos(radians(27.12825))
                - cos(radians(decdeg)) * sin(radians(27.12825)) * cos(radians(radeg - 192.85948))))) % 360 + 360) % 360
       END AS FLOAT) AS glon,
       CAST(glat AS FLOAT) AS glat, CAST(exptime AS FLOAT) AS exptime, propid, 'raw' AS filetype
FROM exposures e JOIN headers h USING (path)"""

# Detections of catalogs whose every detection carries twelve apertures, with
# their header's keys (cards starting with a blank keyword and '=' dropped).
SQL_OBJECT_ROWS = (
    r"""cat_heads AS (
    SELECT path AS catalog, list_filter(cards, lambda c: NOT regexp_matches(c, '^\s*=')) AS cards FROM catalog_headers
),
cat_ok AS (
    SELECT catalog FROM catalog_objects GROUP BY catalog
    HAVING bool_and(coalesce(len(flux_aper) = 12 AND len(fluxerr_aper) = 12, false))
),
object_rows AS (
    SELECT regexp_extract(o.catalog, '[^/]*$') AS filename, o.number AS object_number,
           TRY_CAST(nullif(trim("""
    + sql_header_value("h.cards", "EXPNUM")
    + r"""), '') AS BIGINT) AS expnum,
           TRY_CAST(nullif(trim("""
    + sql_header_value("h.cards", "CCDNUM")
    + r"""), '') AS INTEGER) AS ccdnum,
           TRY_CAST(nullif(trim("""
    + sql_header_value("h.cards", "NITE")
    + r"""), '') AS INTEGER) AS nite,
           nullif(trim("""
    + sql_header_value("h.cards", "BAND")
    + r"""), '') AS band,
           TRY_CAST(regexp_extract(o.catalog, '_r([0-9]+)p[0-9]+_[^/]*$', 1) AS INTEGER) AS reqnum,
           TRY_CAST(regexp_extract(o.catalog, '_r[0-9]+p([0-9]+)_[^/]*$', 1) AS INTEGER) AS attnum,
           CASE WHEN isnan(o.alphawin_j2000) THEN NULL ELSE o.alphawin_j2000 END AS ra,
           CASE WHEN isnan(o.deltawin_j2000) THEN NULL ELSE o.deltawin_j2000 END AS dec,
           CASE WHEN isnan(o.flux_aper[1]) THEN NULL ELSE o.flux_aper[1] END AS flux_aper_1,
           CASE WHEN isnan(o.flux_aper[12]) THEN NULL ELSE o.flux_aper[12] END AS flux_aper_12,
           CASE WHEN isnan(o.fluxerr_aper[1]) THEN NULL ELSE o.fluxerr_aper[1] END AS fluxerr_aper_1,
           o.catalog
    FROM catalog_objects o JOIN cat_heads h USING (catalog)
    WHERE o.catalog IN (SELECT catalog FROM cat_ok)
)"""
)

OBJECT_FLATTEN_SQL = f"""WITH {SQL_OBJECT_ROWS}
SELECT filename, object_number, expnum, ccdnum, nite, band, reqnum, attnum, ra, dec, flux_aper_1, flux_aper_12,
       fluxerr_aper_1
FROM object_rows"""

SQL_IMAGE_ROWS = (
    r"""image_rows AS (
    SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.fz$', '') AS filename,
           TRY_CAST("""
    + sql_header_value("cards", "EXPNUM")
    + r""" AS BIGINT) AS expnum,
           TRY_CAST("""
    + sql_header_value("cards", "CCDNUM")
    + r""" AS SMALLINT) AS ccdnum,
           """
    + sql_header_value("cards", "DETPOS")
    + r""" AS ccdname,
           """
    + sql_header_value("cards", "BAND")
    + r""" AS band,
           CAST(coalesce(TRY_CAST("""
    + sql_header_value("cards", "AIRMASS")
    + r""" AS DOUBLE), 1 / cos(radians(TRY_CAST("""
    + sql_header_value("cards", "ZD")
    + r""" AS DOUBLE)))) AS FLOAT) AS airmass,
           2048 AS naxis1, 4096 AS naxis2,
           TRY_CAST("""
    + sql_header_value("cards", "RA_CENT")
    + r""" AS DOUBLE) AS ra_cent,
           TRY_CAST("""
    + sql_header_value("cards", "DEC_CENT")
    + r""" AS DOUBLE) AS dec_cent,
           'immask' AS filetype
    FROM image_headers WHERE cards IS NOT NULL AND read_error IS NULL
)"""
)

IMAGE_ENRICH_SQL = f"""WITH {SQL_IMAGE_ROWS}
SELECT filename, expnum, ccdnum, ccdname, band, airmass, naxis1, naxis2, ra_cent, dec_cent, filetype FROM image_rows"""

EXPOSURE_HEADER_SCAN_SQL = f"""WITH {SQL_EXPOSURES},
{sql_header_maps('headers')}
SELECT path, header FROM header_maps"""

IMAGE_HEADER_SCAN_SQL = f"""WITH heads AS (SELECT path, cards FROM image_headers WHERE cards IS NOT NULL AND read_error IS NULL),
{sql_header_maps('heads')}
SELECT path, header FROM header_maps"""

OBJECT_CATALOG_SCAN_SQL = f"""WITH heads AS (SELECT path, cards FROM catalog_headers),
{sql_header_maps('heads', drop_blank_eq=True, with_path=False)}
SELECT o.catalog, o.number, o.alphawin_j2000, o.deltawin_j2000, o.flux_aper, o.fluxerr_aper, h.header
FROM catalog_objects o JOIN header_maps h ON h.path = o.catalog"""

EXPOSURE_HEADER_ERRORS_SQL = r"""SELECT path, coalesce(read_error, 'no header cards') AS error FROM raw_headers
WHERE cards IS NULL OR read_error IS NOT NULL"""

ZEROPOINT_REJECTS_SQL = r"""SELECT source_file, filename, CAST(expnum AS BIGINT) AS expnum, CAST(ccdnum AS INTEGER) AS ccdnum,
       CASE WHEN NOT (regexp_matches(filename, '\.(fz|fits|csv|psf)$')
                      AND (regexp_matches(filename, '^D[0-9]{8}_[^_]+_[0-9]+_r[0-9]+p[0-9]+_[^.]+\..*$')
                           OR regexp_matches(filename, '^Merg_allZP_D[0-9]{8}_r[0-9]+p[0-9]+\.csv$')))
                THEN 'catalog name does not parse'
            WHEN expnum <> CAST(regexp_extract(filename, 'D([0-9]{8})_', 1) AS BIGINT)
                THEN 'expnum disagrees with the catalog name'
            WHEN ccdnum <> CASE WHEN starts_with(filename, 'Merg_allZP_') THEN -1
                                ELSE CAST(regexp_extract(filename, '^D[0-9]{8}_[^_]+_([0-9]+)_', 1) AS INTEGER) END
                THEN 'ccdnum disagrees with the catalog name' END AS reason
FROM zeropoint_rows
WHERE reason IS NOT NULL"""

FAILED_CATALOGS_SQL = r"""SELECT catalog, count(*) AS n_objects,
       count(*) FILTER (WHERE coalesce(len(flux_aper) <> 12 OR len(fluxerr_aper) <> 12, true)) AS n_bad,
       'aperture arrays do not hold 12 values' AS error
FROM catalog_objects WHERE catalog IN (SELECT path FROM catalog_headers)
GROUP BY catalog HAVING n_bad > 0"""

_N = HEALPIX_NSIDE

HEALPIX_CENTRES_SQL = f"""WITH {SQL_EXPOSURES},
pixels AS (
    SELECT DISTINCT {sql_healpix_ring('radeg', 'decdeg', HEALPIX_NSIDE)} AS p FROM exposure_sky
    WHERE radeg IS NOT NULL AND decdeg IS NOT NULL
),
rings AS (
    SELECT p,
           CASE WHEN p < {2 * _N * (_N - 1)} THEN CAST(floor((1 + floor(sqrt(1 + 2 * p))) / 2) AS BIGINT)
                WHEN p < {12 * _N * _N - 2 * _N * (_N - 1)} THEN (p - {2 * _N * (_N - 1)}) // {4 * _N} + {_N}
                ELSE CAST(floor((1 + floor(sqrt(2 * ({12 * _N * _N} - p) - 1))) / 2) AS BIGINT) END AS iring
    FROM pixels
),
angles AS (
    SELECT p,
           CASE WHEN p < {2 * _N * (_N - 1)} THEN 1 - iring * iring * 4.0 / {12 * _N * _N}
                WHEN p < {12 * _N * _N - 2 * _N * (_N - 1)} THEN ({2 * _N} - iring) * 2.0 / {3 * _N}
                ELSE -1 + iring * iring * 4.0 / {12 * _N * _N} END AS z,
           CASE WHEN p < {2 * _N * (_N - 1)} THEN (p + 1 - 2 * iring * (iring - 1) - 0.5) * pi() / (2 * iring)
                WHEN p < {12 * _N * _N - 2 * _N * (_N - 1)} THEN
                    ((p - {2 * _N * (_N - 1)}) % {4 * _N} + 1 - CASE WHEN (iring + {_N}) % 2 = 1 THEN 1.0 ELSE 0.5 END)
                    * pi() / {2 * _N}
                ELSE (4 * iring + 1 - ({12 * _N * _N} - p - 2 * iring * (iring - 1)) - 0.5) * pi() / (2 * iring) END AS phi
    FROM rings
)
SELECT p AS hpix, (degrees(phi) % 360 + 360) % 360 AS lon, degrees(asin(greatest(-1, least(1, z)))) AS lat FROM angles"""
