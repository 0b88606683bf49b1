"""Hand-written cases for nights, path keys, product names, sky arithmetic and FITS cards."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import cards, nights, paths, sky


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


@pytest.mark.parametrize(
    "ts,exact,nite",
    [
        ("2017-03-05 11:59:59.999999", True, 20170304),
        ("2017-03-05 12:00:00", True, 20170305),
        ("2017-03-05 00:00:00", True, 20170305),
        ("2017-03-05 00:00:00.000001", True, 20170304),
        ("2017-03-05 00:00:00", False, 20170304),
        ("2016-03-01 03:00:00", True, 20160229),
    ],
)
def test_night_of_naive_times(spark, ts, exact, nite):
    df = spark.createDataFrame([(ts,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert df.select(nights.night_of(F.col("t"), exact)).first()[0] == nite


def test_night_of_zoned_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        df = spark.createDataFrame([("2017-03-05T09:30:00-03:00",)], "t string")
        assert df.select(nights.assign_night_column(F.col("t"), T.StringType())).first()[0] == 20170305
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "path,expnum,nite,error,warning",
    [
        ("/a/20140713/DECam_00335589.fits.fz", 335589, 20140713, False, False),
        ("/a/20140713/src/DECam_00335589.fits.fz", 335589, 20140713, False, False),
        ("/a/20140713/DECam_00099999.fits", None, 20140713, True, False),
        ("/a/20140713/notes_150153.txt", None, 20140713, True, False),
        ("/a/20110101/DECam_00335589.fits", 335589, 20110101, False, True),
        ("DECam_00335589.fits", 335589, None, True, False),
    ],
)
def test_raw_path_keys(spark, path, expnum, nite, error, warning):
    cols = paths.raw_path_columns(F.col("p"))
    row = spark.createDataFrame([(path,)], "p string").select(*[v.alias(k) for k, v in cols.items()]).first()
    assert (row.expnum, row.nite) == (expnum, nite)
    assert (row.error is not None, row.warning is not None) == (error, warning)


@pytest.mark.parametrize(
    "path,expected",
    [
        ("/p/D00335589_g_07_r2p01_immask.fits.fz", ("D00335589_g_07_r2p01_immask.fits", 335589, 7, "g", 2, 1, "immask", ".fz")),
        ("/p/D00335589_VR_07_r2p01_red_fullcat.fits", ("D00335589_VR_07_r2p01_red_fullcat.fits", 335589, 7, "VR", 2, 1, "red_fullcat", "")),
        ("/p/D00335589_g_07_r2p01_sextractorPSFEX.psf", ("D00335589_g_07_r2p01_sextractorPSFEX.psf", 335589, 7, "g", 2, 1, "psfex", "")),
        ("/p/Merg_allZP_D00335589_r2p01.csv", ("Merg_allZP_D00335589_r2p01.csv", 335589, -1, None, 2, 1, "allzp", "")),
    ],
)
def test_product_classify(spark, path, expected):
    cols = paths.product_columns(F.col("p"))
    row = spark.createDataFrame([(path,)], "p string").select(*[v.alias(k) for k, v in cols.items()]).first()
    got = (row.filename, row.expnum, row.ccdnum, row.band, row.reqnum, row.attnum, row.filetype, row.compression)
    assert got == expected
    assert row.path == "/p" and row.error is None


def test_product_classify_rejects_other_extensions(spark):
    cols = paths.product_columns(F.col("p"))
    row = spark.createDataFrame([("/p/D00150039_r4678p01_runlog.txt",)], "p string").select(cols["error"]).first()
    assert row[0] == "unknown extension"


def test_sexagesimal(spark):
    row = spark.createDataFrame([("12:30:00", "-00:30:00", "junk")], "a string, b string, c string").select(
        sky.hours_to_degrees(F.col("a")), sky.dms_to_degrees(F.col("b")), sky.dms_to_degrees(F.col("c"))
    ).first()
    assert row[0] == pytest.approx(187.5) and row[1] == pytest.approx(-0.5) and row[2] is None


@pytest.mark.parametrize(
    "ra,dec,glon,glat",
    [(266.40499, -28.93617, 0.0, 0.0), (0.0, 90.0, 122.9319, 27.1283), (None, None, None, None)],
)
def test_galactic(spark, ra, dec, glon, glat):
    df = spark.createDataFrame([(ra, dec)], "ra double, dec double")
    row = sky.with_galactic(df, "ra", "dec").first()
    lon, lat = sky.galactic(F.col("ra"), F.col("dec"))
    single = df.select(lon.alias("glon"), lat.alias("glat")).first()
    if glon is None:
        assert row.glon is None and row.glat is None and single.glon is None and single.glat is None
        return
    assert single.glon == pytest.approx(row.glon, abs=1e-9) and single.glat == pytest.approx(row.glat, abs=1e-9)
    assert min(abs(row.glon - glon), 360 - abs(row.glon - glon)) < 1e-4
    assert row.glat == pytest.approx(glat, abs=1e-4)


@pytest.mark.parametrize(
    "lon,lat,pix",
    [(0.0, 90.0, 0), (0.0, -90.0, 201326588), (177.511, -41.7652, 167706510), (None, 10.0, -1)],
)
def test_healpix_ring_known_pixels(spark, lon, lat, pix):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert sky.with_healpix_ring(df, 4096, "lon", "lat").first().hpix == pix
    assert df.select(sky.healpix_ring(4096, F.col("lon"), F.col("lat"))).first()[0] == pix


def test_healpix_centres_nside1(spark):
    df = spark.createDataFrame([(0,), (4,), (8,)], "p long")
    rows = {r.p: (r.lon, r.lat) for r in sky.with_healpix_ring_centre(df, 1, "p").collect()}
    assert rows[0] == pytest.approx((45.0, 41.8103), abs=1e-4)
    assert rows[4] == pytest.approx((0.0, 0.0), abs=1e-4)
    assert rows[8] == pytest.approx((45.0, -41.8103), abs=1e-4)


@pytest.mark.parametrize("nside", [1, 2, 16])
def test_healpix_round_trip_every_pixel(spark, nside):
    pixels = spark.range(12 * nside * nside).withColumnRenamed("id", "p")
    centres = sky.with_healpix_ring_centre(pixels, nside, "p")
    back = sky.with_healpix_ring(centres, nside, "lon", "lat")
    assert back.where(F.col("hpix") != F.col("p")).count() == 0


def test_healpix_round_trip_sampled_fine_pixels(spark):
    nside = 4096
    # Every 997th pixel of the 201,326,592 at nside 4096, both caps and the belt.
    pixels = spark.range(0, 12 * nside * nside, 997).withColumnRenamed("id", "p")
    back = sky.with_healpix_ring(sky.with_healpix_ring_centre(pixels, nside, "p"), nside, "lon", "lat")
    assert back.where(F.col("hpix") != F.col("p")).count() == 0


def card(text: str) -> str:
    return text.ljust(80)[:80]


def test_header_cards(spark):
    header = [
        card("SIMPLE  =                    T / conforms"),
        card("EXPNUM  =               335589 / exposure"),
        card("OBJECT  = 'O''Brien field'     / doubled quote"),
        card("EXPTIME =             9.0D+01 / D exponent"),
        card("PROGRAM = 'a long &'"),
        card("CONTINUE  'program name'"),
        card("COMMENT   not a value = 3"),
        card("        = 'blank keyword'"),
        card("FILTER  = 'r DECam SDSS c0002 6415.0 1480.0'"),
        card("FILTER  = 'g DECam SDSS c0001 4720.0 1520.0' / repeated, last wins"),
        card("SEQID   = 'x / y'           / slash inside quotes"),
        card("END"),
    ]
    df = spark.createDataFrame([("/r/20140713/DECam_00335589.fits.fz", header)], "path string, cards array<string>")
    h = df.select(cards.header_map(F.col("cards"), F.col("path")).alias("h")).first().h
    assert h["SIMPLE"] == "T" and h["EXPNUM"] == "335589"
    assert h["OBJECT"] == "O'Brien field"
    assert h["EXPTIME"] == "9.0E+01"
    assert h["PROGRAM"] == "a long program name"
    assert h["FILTER"] == "g DECam SDSS c0001 4720.0 1520.0"
    assert h["SEQID"] == "x / y"
    assert "COMMENT" not in h and "" not in h and "END" not in h
    assert h["FILENAME"] == "DECam_00335589.fits" and h["FILEPATH"].endswith(".fits.fz")
    value = df.select(cards.keyword_value(F.col("cards"), "FILTER")).first()[0]
    assert value == "g DECam SDSS c0001 4720.0 1520.0"
