"""File readers: FITS header blocks, zeropoint CSVs bound by header name, saved inventories."""

from __future__ import annotations

import json

import pytest

from skyledger.sources import headers, inventories, zeropoints

BLOCK = 2880


def _header(cards: list[str]) -> bytes:
    text = "".join(c.ljust(80)[:80] for c in cards + ["END"])
    padded = text.ljust((len(text) + BLOCK - 1) // BLOCK * BLOCK)
    return padded.encode("ascii")


def _image(extname: str, n: int) -> bytes:
    head = _header(
        ["XTENSION= 'IMAGE   '", "BITPIX  =                   16", "NAXIS   =                    2",
         f"NAXIS1  = {n:>20d}", f"NAXIS2  = {n:>20d}", "PCOUNT  =                    0",
         "GCOUNT  =                    1", f"EXTNAME = '{extname}'"]
    )
    size = 2 * n * n
    return head + b"\0" * ((size + BLOCK - 1) // BLOCK * BLOCK)


def _fits(n_ext: int) -> bytes:
    primary = _header(["SIMPLE  =                    T", "BITPIX  =                    8", "NAXIS   =                    0",
                       f"NEXTEND = {n_ext:>20d}", "OBJECT  = 'made-up test file'"])
    return primary + b"".join(_image("SCI" if i == 0 else f"EXT{i}", 40) for i in range(n_ext))


def test_fits_headers_and_unit_counts(spark, tmp_path):
    # Made-up FITS files for the test: two whole ones, one truncated, one empty.
    good = tmp_path / "DECam_00200001.fits"
    good.write_bytes(_fits(3))
    other = tmp_path / "DECam_00200002.fits"
    other.write_bytes(_fits(1))
    cut = tmp_path / "DECam_00200003.fits"
    cut.write_bytes(_fits(2)[:1000])
    empty = tmp_path / "DECam_00200004.fits"
    empty.write_bytes(b"")
    paths = spark.createDataFrame([(str(p),) for p in (good, other, cut, empty)], "path string")

    primary = {r.path: r for r in headers.read_fits_headers(paths).collect()}
    parsed = headers.parse_headers(spark.createDataFrame(list(primary.values()))).rows
    values = {r.path: r.header for r in parsed.collect()}
    assert values[str(good)]["NEXTEND"] == "3" and values[str(good)]["OBJECT"] == "made-up test file"
    assert primary[str(cut)].cards is None and primary[str(cut)].read_error
    assert primary[str(empty)].cards is None

    sci = {r.path: r for r in headers.read_fits_headers(paths, extname="SCI").collect()}
    assert any(c.startswith("EXTNAME = 'SCI'") for c in sci[str(good)].cards)

    counts = {r.path: r.n_hdus for r in headers.count_fits_hdus(paths).collect()}
    assert counts[str(good)] == 4 and counts[str(other)] == 2


def test_zeropoint_csvs_bind_by_header_name(spark, tmp_path):
    # Made-up calibration files; the second lists its columns in another order.
    a = tmp_path / "Merg_allZP_D00200001_r1p01.csv"
    a.write_text("FILENAME,EXPNUM,CCDNUM,NewZP,NewZPrms,NewZPFlag\nD00200001_g_01_r1p01_fullcat.fits,200001,1,31.5,0.01,0\n")
    b = tmp_path / "Merg_allZP_D00200002_r1p01.csv"
    b.write_text("EXPNUM,NewZPFlag,FILENAME,CCDNUM,NewZPrms,NewZP\n200002,1,D00200002_r_05_r1p01_fullcat.fits,5,0.02,nan\n\n")
    rows = {r.source_file: r for r in zeropoints.read_zeropoint_csvs(spark, str(tmp_path / "*.csv")).collect()}
    assert rows[a.name].expnum == 200001 and rows[a.name].newzp == pytest.approx(31.5)
    second = rows[b.name]
    assert (second.expnum, second.ccdnum, second.newzpflag) == (200002, 5, 1)
    assert second.filename == "D00200002_r_05_r1p01_fullcat.fits" and second.newzp is None


def test_remote_snapshot_json(spark, tmp_path):
    # A made-up saved response: metadata first, then archive rows.
    doc = [{"META": {"endpoint": "adv_search"}},
           {"md5sum": "abc", "original_filename": "/x/DECam_00200001.fits.fz", "proc_type": "raw",
            "obs_type": "object", "ifilter": "g DECam", "caldat": "2020-01-01", "exposure": 90.0}]
    path = tmp_path / "snapshot.json"
    path.write_text(json.dumps(doc))
    rows = inventories.read_remote_snapshot(spark, str(path)).collect()
    assert [r.md5sum for r in rows] == ["abc"]


def test_inventory_export_round_trip_and_refusal(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 200001, 20200101, None), ("b", None, None, 1.5)], "md5sum string, expnum bigint, nite int, ra double"
    )
    for fmt in ("parquet", "csv"):
        out = str(tmp_path / fmt)
        inventories.inventory_export(df, out, fmt)
        back = inventories.read_inventory_export(spark, out, fmt, df.schema)
        assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        inventories.inventory_export(df, str(tmp_path / "x"), "json")
    assert not (tmp_path / "x").exists()
