"""Hand-written cases for searches, enrichment, tags, calibrations, the ledger and the audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators import audit, enrich, ledger, reconcile, search
from skyledger.sources.headers import parse_headers

LISTING = (
    "path string, length bigint, is_dir boolean, is_link boolean, target_exists boolean, root_rank int, "
    "tree string, modified timestamp_ntz"
)
T0 = dt.datetime(2020, 1, 1)


def card(text: str) -> str:
    return text.ljust(80)[:80]


def headers_of(spark, rows):
    df = spark.createDataFrame(
        [(p, [card(c) for c in cs] + [card("END")], None) for p, cs in rows],
        "path string, cards array<string>, read_error string",
    )
    return parse_headers(df).rows


def test_release_window_needs_both_ends(spark):
    remote = spark.createDataFrame(
        [("a", 200001, "raw", "object", "g x", 90.0, dt.date(2020, 1, 1), dt.date(2020, 6, 1), "decam", "P")],
        "md5sum string, expnum bigint, proc_type string, obs_type string, filter string, exposure double, "
        "caldat date, release_date date, instrument string, proposal string",
    )
    assert search.archive_search(remote, tstop="2023-01-01", release=("2021-01-01", None)).count() == 1
    assert search.archive_search(remote, tstop="2023-01-01", release=("2021-01-01", "2021-01-02")).count() == 0
    assert search.archive_search(remote, tstop="2023-01-01", propid=" P ").count() == 1


def test_exposure_without_position_or_known_filter(spark):
    rows = headers_of(spark, [("/r/20200101/DECam_00200001.fits.fz",
                               ["EXPNUM  =               200001", "FILTER  = 'q odd filter'",
                                "DATE-OBS= '2020-01-02T03:04:05.5'", "SEQID   = '   '"])])
    row = enrich.exposure_enrich(rows).first()
    assert row.hpix == -1 and row.glon is None and row.glat is None and row.band is None
    assert row.field is None and row.nite == 20200101 and row.filetype == "raw"


def test_image_airmass_from_zenith_distance(spark):
    rows = headers_of(spark, [("/p/D00200001_g_01_r1p01_immask.fits.fz", ["ZD      =                 60.0"]),
                              ("/p/D00200001_g_02_r1p01_immask.fits.fz", ["CCDNUM  =                    2"])])
    got = {r.filename: r.airmass for r in enrich.image_enrich(rows).collect()}
    assert got["D00200001_g_01_r1p01_immask.fits"] == pytest.approx(2.0)
    assert got["D00200001_g_02_r1p01_immask.fits"] is None


def test_zeropoint_detector_must_match_the_name(spark):
    rows = spark.createDataFrame(
        [("Merg_allZP_D00200001_r1p01.csv", "D00200001_g_07_r1p01_fullcat.fits", 200001, 8, 31.0, 0.1, 0),
         ("Merg_allZP_D00200001_r1p01.csv", "D00200001_g_09_r1p01_fullcat.fits", 200001, 9, None, 0.1, 0)],
        "source_file string, filename string, expnum bigint, ccdnum int, newzp double, newzprms double, newzpflag int",
    )
    out = enrich.zeropoint_conform(rows)
    assert [r.ccdnum for r in out.rows.collect()] == [9]
    assert out.rows.first().mag_zero is None and out.rows.first().band == "g"
    assert [r.reason for r in out.errors.collect()] == ["ccdnum disagrees with the catalog name"]


def test_effective_zeropoint_known_value(spark):
    zps = spark.createDataFrame([("c", 200001, 7, 25.0, "g"), ("d", 200001, 8, 25.0, "VR")],
                                "catalogname string, expnum bigint, ccdnum int, mag_zero float, band string")
    exps = spark.createDataFrame([(200001, 100.0, 60.0)], "expnum bigint, exptime float, zd float")
    got = {r.catalogname: r.eff_mag_zero for r in enrich.effective_zeropoint(zps, exps).collect()}
    assert got["c"] == pytest.approx(29.616, abs=1e-3) and got["d"] is None


def test_partly_registered_exposure_counts_as_archived(spark):
    jobs = spark.createDataFrame([(" 200001", "done"), ("200002", "done"), ("200003", "DONE"), ("x1", "done")],
                                 "jobid string, status string")
    done = ledger.completed_jobs(jobs)
    assert sorted(r.expnum for r in done.collect()) == [200001, 200002]
    ledger_rows = spark.createDataFrame([(200001, "a.fits")], "expnum bigint, filename string")
    assert [r.expnum for r in ledger.unarchived_jobs(done, ledger_rows).collect()] == [200002]


def test_locate_prefers_root_rank_over_layout(spark):
    listing = spark.createDataFrame(
        [("/r1/20200101/src/DECam_00200001.fits.fz", 5, False, False, True, 1, "raw", T0),
         ("/r2/20200101/DECam_00200001.fits.fz", 5, False, False, True, 2, "raw", T0),
         ("/m/20200101/DECam_00200002.fits.fz", 5, False, False, True, 1, "mirror", T0),
         ("/r1/20200101/DECam_00200002.fits.fz", 0, False, False, True, 1, "raw", T0)],
        LISTING,
    )
    log = spark.createDataFrame([(200001, dt.datetime(2020, 1, 2, 3)), (200002, dt.datetime(2020, 1, 2, 4)),
                                 (200003, dt.datetime(2020, 1, 2, 5))], "id bigint, date timestamp_ntz")
    remote = spark.createDataFrame([(200003, "bb"), (200003, "aa")], "expnum bigint, md5sum string")
    got = {r.expnum: (r.source, r.location) for r in reconcile.locate_exposures(listing, log, remote).collect()}
    assert got[200001] == ("local", "/r1/20200101/src/DECam_00200001.fits.fz")
    assert got[200002] == ("mirror", "/m/20200101/DECam_00200002.fits.fz")
    assert got[200003] == ("remote", "https://remote.example.org/api/retrieve/aa")


def test_integrity_audit_size_then_checksum(spark):
    listing = spark.createDataFrame(
        [("/r/20200101/DECam_00200001.fits.fz", 10, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200002.fits.fz", 11, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200003.fits.fz", 10, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200004.fits.fz", 10, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200005.fits.fz", 10, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200006.fits.fz", 10, False, False, True, 1, "raw", T0),
         ("/r/20200101/DECam_00200007.fits.fz", 10, False, False, True, 1, "raw", T0)],
        LISTING,
    )
    inventory = spark.createDataFrame([(200001, "good", 10), (200002, "x", 10), (200003, "other", 10),
                                       (200004, "x", 10), (200005, None, 10), (200006, "x", 10)],
                                      "expnum bigint, md5sum string, filesize bigint")
    sums = spark.createDataFrame([("/r/20200101/DECam_00200001.fits.fz", "good"),
                                  ("/r/20200101/DECam_00200003.fits.fz", "bad"),
                                  ("/r/20200101/DECam_00200005.fits.fz", "known"),
                                  ("/r/20200101/DECam_00200006.fits.fz", None)], "path string, md5 string")
    got = {r.expnum: r.verdict for r in audit.integrity_audit(listing, inventory, sums).collect()}
    assert got == {
        200001: "ok", 200002: "size mismatch", 200003: "checksum mismatch", 200004: "checksum not compared",
        200005: "checksum not compared", 200006: "unread", 200007: "not in inventory",
    }
