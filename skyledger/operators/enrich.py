"""From parsed headers and catalog rows to rows of the managed tables.

Each operator is a single projection over its input (no join, no shuffle),
except :func:`effective_zeropoint`, which joins calibrations to exposures on
``expnum``. Header values are text; they are cast with ``try_cast`` so one bad
value gives a null, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cards import keyword_value
from ..functions.nights import night_of
from ..functions.paths import base_name, product_columns, strip_fz
from ..functions.sky import dms_to_degrees, hours_to_degrees, with_galactic, with_healpix_ring
from ..schemas import EXPOSURE, IMAGE, OBJECTS, ZEROPOINT, TableSpec
from ..session import checkpoint_dir
from ..sources.archive import ScanResult
from ..sources.catalogs import catalog_keys

HEALPIX_NSIDE = 4096

# Whole FILTER strings of the camera's filter wheel and the band each names.
FILTER_BANDS = {
    "u DECam c0006 3500.0 1000.0": "u",
    "g DECam SDSS c0001 4720.0 1520.0": "g",
    "r DECam SDSS c0002 6415.0 1480.0": "r",
    "i DECam SDSS c0003 7835.0 1470.0": "i",
    "z DECam SDSS c0004 9260.0 1520.0": "z",
    "Y DECam c0005 10095.0 1130.0": "Y",
    "VR DECam c0007 6300.0 2600.0": "VR",
    "N964 DECam c0008 9645.0 94.0": "N964",
    "solid plate 0.0 0.0": "block",
    "pinhole plate 0.0 0.0": "pin",
    "Empty 0.0 0.0": "empty",
}

# Header keywords whose exposure column has another name.
EXPOSURE_RENAMES = {
    "date_obs": "DATE-OBS",
    "altitude": "OBS-ELEV",
    "longitude": "OBS-LONG",
    "latitude": "OBS-LAT",
    "mjd_obs": "MJD-OBS",
    "time_obs": "TIME-OBS",
    "observatory": "OBSERVAT",
    "instrument": "INSTRUME",
    "telescope": "TELESCOP",
}

# Atmospheric extinction per airmass, magnitudes, by band.
EXTINCTION = {"u": 0.436, "g": 0.192, "r": 0.097, "i": 0.071, "z": 0.083, "Y": 0.067}


def header_value(header: Column, keyword: str) -> Column:
    return F.try_element_at(header, F.lit(keyword))


def _text(c: Column) -> Column:
    """Trimmed text, with blank as null."""
    t = F.trim(c)
    return F.when(t != "", t)


def _typed(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return _text(c)
    value = _text(c).try_cast(dtype)
    if dtype in ("float", "double"):
        value = F.when(~F.isnan(value), value)
    return value


def header_text(header: Column, keyword: str) -> Column:
    """Trimmed text of a header keyword, null when absent or blank."""
    return _text(header_value(header, keyword))


def header_text_of_cards(cards: Column, keyword: str) -> Column:
    """Trimmed text of one keyword read straight from the cards (last card wins), null when blank."""
    return _text(keyword_value(cards, keyword))


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def filter_band(filter_text: Column) -> Column:
    """Band of a whole FILTER string, null when the string is not a known filter."""
    mapping = F.create_map(*[F.lit(x) for kv in FILTER_BANDS.items() for x in kv])
    return F.try_element_at(mapping, _text(filter_text))


def exposure_enrich(headers: DataFrame) -> DataFrame:
    """One 57-column exposure row per parsed raw header ``(path, header)``.

    Positions in degrees come from the sexagesimal RA/DEC (and TELRA/TELDEC);
    ``band`` from the whole FILTER string; ``field`` is the first word of
    SEQID; ``nite`` the observing night of DATE-OBS; ``hpix`` the HEALPix RING
    pixel at nside 4096 (-1 without a position); ``glon``/``glat`` the
    Galactic position (null without one).
    """
    h = F.col("header")
    staged = headers.select(
        "path",
        "header",
        hours_to_degrees(_text(header_value(h, "RA"))).alias("_radeg"),
        dms_to_degrees(_text(header_value(h, "DEC"))).alias("_decdeg"),
        _text(header_value(h, "DATE-OBS")).try_cast("timestamp_ntz").alias("_date_obs"),
    )
    staged = with_healpix_ring(staged, HEALPIX_NSIDE, "_radeg", "_decdeg", "_hpix")
    staged = with_galactic(staged, "_radeg", "_decdeg", "_glon", "_glat")
    seqid = _text(header_value(h, "SEQID"))
    computed = {
        "expnum": _typed(header_value(h, "EXPNUM"), "bigint"),
        "date_obs": F.col("_date_obs"),
        "nite": night_of(F.col("_date_obs")),
        "radeg": F.col("_radeg"),
        "decdeg": F.col("_decdeg"),
        "tradeg": hours_to_degrees(_text(header_value(h, "TELRA"))),
        "tdecdeg": dms_to_degrees(_text(header_value(h, "TELDEC"))),
        "band": filter_band(header_value(h, "FILTER")),
        "field": F.substring(F.split(seqid, r"\s+").getItem(0), 1, 30),
        "hpix": F.col("_hpix"),
        "glon": F.col("_glon"),
        "glat": F.col("_glat"),
        "filetype": F.lit("raw"),
        "filepath": header_value(h, "FILEPATH"),
        "filename": header_value(h, "FILENAME"),
    }
    return staged.select(*[_column(EXPOSURE, name, computed, EXPOSURE_RENAMES) for name in EXPOSURE.names])


def _column(spec: TableSpec, name: str, computed: dict[str, Column], renames: dict[str, str]) -> Column:
    dtype = spec.type_of(name)
    if name in computed:
        value = computed[name]
    else:
        value = _typed(header_value(F.col("header"), renames.get(name, name.upper())), dtype)
    return value.cast(dtype).alias(name)


def image_enrich(headers: DataFrame) -> DataFrame:
    """One 87-column image row per parsed ``SCI`` header ``(path, header)``.

    A missing AIRMASS is computed from the zenith distance, ``ccdname`` is the
    detector position, the image size is fixed by the camera.
    """
    h = F.col("header")
    zd = _typed(header_value(h, "ZD"), "double")
    airmass = F.coalesce(_typed(header_value(h, "AIRMASS"), "double"), F.lit(1.0) / F.cos(F.radians(zd)))
    computed = {
        "airmass": airmass,
        "ccdname": _text(header_value(h, "DETPOS")),
        "naxis1": F.lit(2048),
        "naxis2": F.lit(4096),
        "filetype": F.lit("immask"),
        "filename": strip_fz(base_name(F.col("path"))),
    }
    return headers.select(*[_column(IMAGE, name, computed, {}) for name in IMAGE.names])


def zeropoint_conform(rows: DataFrame) -> ScanResult:
    """Zeropoint CSV rows to zeropoint table rows; id mismatches with the catalog name to rejects.

    The catalog name (``filename`` in the CSV) encodes exposure, band and
    detector; a row whose ``expnum`` or ``ccdnum`` disagrees is rejected.
    """
    named = product_columns(F.col("filename"))
    staged = rows.select(
        "*",
        named["expnum"].alias("_name_expnum"),
        named["ccdnum"].alias("_name_ccdnum"),
        named["band"].alias("_name_band"),
    )
    reason = (
        F.when(F.col("_name_expnum").isNull(), F.lit("catalog name does not parse"))
        .when(F.col("expnum") != F.col("_name_expnum"), F.lit("expnum disagrees with the catalog name"))
        .when(F.col("ccdnum") != F.col("_name_ccdnum"), F.lit("ccdnum disagrees with the catalog name"))
    )
    staged = staged.withColumn("_reason", reason)
    accepted = staged.where(F.col("_reason").isNull()).select(
        F.col("source_file").alias("filename"),
        F.col("filename").alias("catalogname"),
        F.col("expnum").cast("bigint"),
        F.col("ccdnum").cast("int"),
        _nan_null(F.col("newzp")).cast("float").alias("mag_zero"),
        _nan_null(F.col("newzprms")).cast("float").alias("sigma_mag_zero"),
        F.col("newzpflag").cast("int").alias("flag"),
        F.col("_name_band").alias("band"),
        F.lit("expCalib").alias("source"),
    )
    rejects = staged.where(F.col("_reason").isNotNull()).select(
        "source_file", "filename", "expnum", "ccdnum", F.col("_reason").alias("reason")
    )
    return ScanResult(accepted.select(*ZEROPOINT.names), rejects)


N_APERTURES = 12


def catalog_verdicts(scanned: DataFrame, arrays: tuple[str, ...] = ("flux_aper", "fluxerr_aper")) -> DataFrame:
    """``(catalog, n_objects, n_bad)`` per catalog: objects for which one of ``arrays`` lacks 12 values.

    A partial aggregation per catalog: even a catalog holding a large share of
    all detections is counted map-side first.
    """
    bad = F.lit(False)
    for name in arrays:
        bad = bad | F.coalesce(F.size(name) != N_APERTURES, F.lit(True))
    return scanned.groupBy("catalog").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("n_bad"),
    )


def loadable_catalogs(catalog_objects: DataFrame, catalog_headers: DataFrame) -> DataFrame:
    """``(catalog, hdr_*)``: one small row for each catalog that has a header and no bad object."""
    good = catalog_verdicts(catalog_objects).where("n_bad = 0").select("catalog")
    return catalog_keys(catalog_headers).join(good, "catalog")


def loadable_objects(catalog_objects: DataFrame, catalog_headers: DataFrame) -> DataFrame:
    """Detections of every loadable catalog, with the catalog's header values.

    Catalogs are judged first and reduced to one small row each, which is
    settled in the shared checkpoint folder. Detections are then joined once,
    directly from their scan, so adaptive execution can split a crowded catalog.
    """
    checkpoint_dir(catalog_objects.sparkSession)
    return catalog_objects.join(loadable_catalogs(catalog_objects, catalog_headers).checkpoint(), "catalog")


def object_flatten(scanned: DataFrame) -> ScanResult:
    """Detections with headers to 85-column object rows; a catalog with any bad object fails whole.

    ``scanned`` carries either the whole ``header`` map of each detection's
    catalog or just the ``hdr_*`` values of :func:`~skyledger.sources.catalogs.objects_with_keys`.

    ``errors`` lists failed catalogs. Failure is decided by a per-catalog
    aggregate joined back on the catalog (one row per catalog), rather than
    a window, so a crowded catalog never has to sit in one task.
    """
    verdicts = catalog_verdicts(scanned)
    failed = verdicts.where(F.col("n_bad") > 0)
    good = scanned.join(failed.select("catalog"), "catalog", "left_anti")
    errors = failed.select("catalog", "n_objects", "n_bad", F.lit("aperture arrays do not hold 12 values").alias("error"))
    return ScanResult(object_rows(good), errors)


def object_rows(scanned: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Object table rows of detections with header values; every object has its twelve apertures.

    Columns of ``scanned`` named in ``extra`` are kept beside them.
    """
    if "header" in scanned.columns:
        def value_of(keyword: str) -> Column:
            return header_value(F.col("header"), keyword)
    else:
        def value_of(keyword: str) -> Column:
            return F.col(f"hdr_{keyword.lower()}")
    name = base_name(F.col("catalog"))
    parsed = product_columns(F.col("catalog"))
    computed: dict[str, Column] = {
        "filename": name,
        "object_number": F.col("number"),
        "ra": F.col("alphawin_j2000"),
        "dec": F.col("deltawin_j2000"),
        "expnum": _typed(value_of("EXPNUM"), "bigint"),
        "ccdnum": _typed(value_of("CCDNUM"), "int"),
        "nite": _typed(value_of("NITE"), "int"),
        "band": _text(value_of("BAND")),
        "reqnum": parsed["reqnum"],
        "attnum": parsed["attnum"],
    }
    for i in range(1, N_APERTURES + 1):
        computed[f"flux_aper_{i}"] = F.element_at("flux_aper", i)
        computed[f"fluxerr_aper_{i}"] = F.element_at("fluxerr_aper", i)
    present = set(scanned.columns)
    cols = []
    for col_name in OBJECTS.names:
        dtype = OBJECTS.type_of(col_name)
        if col_name in computed:
            value = computed[col_name]
        elif col_name in present:
            value = F.col(col_name)
        else:
            value = F.lit(None)
        value = value.cast(dtype)
        if dtype in ("float", "double"):
            value = _nan_null(value)
        cols.append(value.alias(col_name))
    return scanned.select(*cols, *extra)


def effective_zeropoint(zeropoints: DataFrame, exposures: DataFrame) -> DataFrame:
    """``mag_zero + 2.5 log10(exptime) - k(band) / cos(zd)`` per zeropoint row with an exposure.

    ``k`` is the band's extinction; other bands, a null zeropoint or a
    non-positive exposure time give null.
    """
    k_map = F.create_map(*[F.lit(x) for kv in EXTINCTION.items() for x in kv])
    exp = exposures.select(
        "expnum", F.col("exptime").cast("double").alias("_exptime"), F.col("zd").cast("double").alias("_zd")
    )
    joined = zeropoints.join(exp, "expnum")
    k = F.try_element_at(k_map, F.col("band"))
    eff = (
        F.col("mag_zero").cast("double")
        + F.lit(2.5) * F.log10(F.col("_exptime"))
        - k / F.cos(F.radians(F.col("_zd")))
    )
    eff = F.when(F.col("_exptime") > 0, eff)
    return joined.select("catalogname", "expnum", "ccdnum", "band", eff.alias("eff_mag_zero"))


def one_exposure_per_expnum(exposures: DataFrame) -> DataFrame:
    """The exposure row of the smallest file path for each ``expnum`` (null ``expnum`` dropped).

    One ``groupBy(expnum)`` with ``min_by(row, filepath)``: it combines
    map-side, so an exposure with many copies never sits whole in one task,
    and the headers behind the rows are parsed once (a choice made by a
    separate aggregate joined back would parse them a second time).
    """
    others = [c for c in exposures.columns if c != "expnum"]
    best = exposures.where(F.col("expnum").isNotNull()).groupBy("expnum").agg(
        F.min_by(F.struct(*others), F.col("filepath")).alias("_row")
    )
    return best.select("expnum", "_row.*").select(*exposures.columns)
