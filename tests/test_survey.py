"""Calibration, sky layout, repair and saved snapshots on hand-written rows (all made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions.cards import keyword_value
from skyledger.functions.sky import with_healpix_nested, with_healpix_ring
from skyledger.operators import repair
from skyledger.operators.audit import corrupt_file_audit

LISTING = "path string, length long, is_dir boolean, is_link boolean, target_exists boolean, root_rank int, tree string, modified timestamp_ntz"
BIG = 300 * 1024 * 1024


def card(keyword: str, value: str) -> str:
    return f"{keyword:<8}= {value}".ljust(80)


def continued(value: str) -> str:
    return f"CONTINUE  {value}".ljust(80)


def listed(path, tree="raw", rank=1, length=BIG, link=False, exists=True):
    return (path, length, False, link, exists, rank, tree, dt.datetime(2020, 1, 1))


def test_small_file_is_judged_by_the_header_that_the_scan_keeps(spark):
    path = "/a/20200101/DECam_00200001.fits.fz"
    reads = [(path, [card("NEXTEND", "70")], None), (path, [card("NEXTEND", "9")], None)]
    headers = spark.createDataFrame(reads, "path string, cards array<string>, read_error string")
    audited = corrupt_file_audit(spark.createDataFrame([listed(path, length=1000)], LISTING), headers)
    assert audited.select("verdict").first()[0] == "bad"


def test_repair_takes_the_first_sound_copy(spark):
    name = lambda root, n: f"/{root}/20200101/DECam_{n:08d}.fits.fz"
    rows = [
        listed(name("a", 200001), length=0), listed(name("b", 200001), rank=2), listed(name("c", 200001), rank=3),
        listed(name("a", 200002), length=0), listed(name("m", 200002), tree="mirror"),
        listed(name("a", 200003), length=0), listed(name("m", 200003), tree="mirror", length=0),
        listed(name("a", 200004), length=0),
        listed(name("a", 200005), link=True, exists=False),
        listed(name("a", 200006)), listed(name("a", 200007)), listed(name("a", 200008)),
    ]
    sums = [(name("b", 200001), "0"), (name("a", 200006), "AA"), (name("a", 200007), "bb"), (name("a", 200008), None)]
    remote = [(200001, "x1"), (200003, "z"), (200003, "y"), (200004, "w"), (200006, "aa"), (200007, "cc"), (200008, "d")]
    plan = repair.repair_plan(
        spark.createDataFrame(rows, LISTING),
        spark.createDataFrame([], "path string, cards array<string>, read_error string"),
        spark.createDataFrame(sums, "path string, md5 string"),
        spark.createDataFrame(remote, "expnum long, md5sum string"),
        spark.createDataFrame([(200004,)], "expnum long"),
    )
    fetch = "https://remote.example.org/api/retrieve/"
    assert {(r.path, r.reason, r.source, r.location) for r in plan.collect()} == {
        (name("a", 200001), "audit", "local", name("c", 200001)),
        (name("b", 200001), "checksum", "local", name("c", 200001)),
        (name("a", 200002), "audit", "mirror", name("m", 200002)),
        (name("a", 200003), "audit", "remote", fetch + "y"),
        (name("a", 200004), "audit", None, None),
        (name("a", 200005), "audit", None, None),
        (name("a", 200007), "checksum", "remote", fetch + "cc"),
    }


@pytest.fixture(scope="module")
def sky(spark):
    """Positions over the whole sphere, poles and ra 0 included."""
    rows = spark.range(40_000).select(
        "id", F.pmod(F.col("id") * 137.50776405, F.lit(360.0)).alias("ra"), F.degrees(F.asin(1 - (2 * F.col("id") + 1) / 40_000)).alias("dec")
    )
    extra = spark.createDataFrame([(-1, 0.0, 90.0), (-2, 359.9999, 0.0), (-3, math.nan, 1.0), (-4, 1.0, None)], "id long, ra double, dec double")
    return rows.union(extra)


def test_nested_pixels_are_ring_pixels_in_another_order(spark, sky):
    """Both orders number the same pixels, and four neighbours make one pixel of the next coarser level."""
    placed = with_healpix_ring(sky.where("id >= 0"), 16, "ra", "dec", "ring")
    placed = with_healpix_nested(with_healpix_nested(placed, 4, "ra", "dec", "nested"), 3, "ra", "dec", "coarse")
    pairs = placed.select("ring", "nested", "coarse").distinct().collect()
    assert len(pairs) == len({p.ring for p in pairs}) == len({p.nested for p in pairs}) == 12 * 16 * 16
    assert {p.nested for p in pairs} == set(range(12 * 16 * 16))
    assert all(p.nested // 4 == p.coarse for p in pairs)
