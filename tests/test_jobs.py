"""Hand-written cases for audits, table writes and the load jobs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from skyledger.operators import audit, tables
from skyledger.operators.inventory import raw_exposure_files
from skyledger.operators.tables import TableStore, check_batch
from skyledger.plans import loads
from skyledger.plans.archive import Archive
from skyledger.schemas import LEDGER, PROCTAG, TableSpec

LISTING = (
    "path string, length bigint, is_dir boolean, is_link boolean, target_exists boolean, root_rank int, "
    "tree string, modified timestamp_ntz"
)
T0 = dt.datetime(2020, 1, 1)
MIB = 1024 * 1024


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex[:8]}"))


def header(nextend: int) -> list[str]:
    return [f"NEXTEND = {nextend:>20d}".ljust(80), "END".ljust(80)]


def test_corrupt_file_audit_rules(spark):
    root = "/r/20200101/DECam_00"
    listing = spark.createDataFrame(
        [
            (root + "200001.fits.fz", 10 * MIB, False, False, True, 1, "raw", T0),  # small, 71 units
            (root + "200002.fits.fz", 10 * MIB, False, False, True, 1, "raw", T0),  # small, 70 units
            (root + "200003.fits.fz", 0, False, False, True, 1, "raw", T0),  # empty
            (root + "200004.fits.fz", 300 * MIB, False, False, True, 1, "raw", T0),  # large, not opened
            (root + "200005.fits.fz", None, False, True, False, 1, "raw", T0),  # broken link
        ],
        LISTING,
    )
    heads = spark.createDataFrame(
        [(root + "200001.fits.fz", header(70), None), (root + "200002.fits.fz", header(69), None)],
        "path string, cards array<string>, read_error string",
    )
    verdicts = {r.expnum: r.verdict for r in audit.corrupt_file_audit(listing, heads).collect()}
    assert verdicts == {200001: "keep", 200002: "bad", 200003: "bad", 200004: "keep", 200005: "keep"}
    strict = {r.expnum: r.reason for r in audit.corrupt_file_audit(listing, heads, links=True).collect()}
    assert strict[200005] == "broken link"
    ranged = audit.corrupt_file_audit(listing, heads, expmin=200001, expmax=200004)
    assert sorted(r.expnum for r in ranged.collect()) == [200002, 200003]


def test_checksums_are_compared_without_regard_to_case(spark):
    path = "/r/20200101/DECam_00200001.fits.fz"
    listing = spark.createDataFrame([(path, 10, False, False, True, 1, "raw", T0)], LISTING)
    inventory = spark.createDataFrame([(200001, "AB12", 10)], "expnum bigint, md5sum string, filesize bigint")
    sums = spark.createDataFrame([(path, "ab12")], "path string, md5 string")
    assert audit.integrity_audit(listing, inventory, sums).first().verdict == "ok"


def test_check_batch_rejects(spark):
    spec = TableSpec("t", (("k", "bigint", None), ("name", "string", 3), ("x", "float", None)), key=("k",))
    batch = spark.createDataFrame(
        [("1", "abc", 1.0), ("2", "abcd", 2.0), ("3", "a", 3.0), ("3", "b", 4.0), (None, "c", 5.0), ("x", "d", 6.0),
         ("4", "", float("nan"))],
        "k string, NAME string, x double",
    )
    existing = spark.createDataFrame([(1,)], "k bigint")
    accepted, rejects = check_batch(batch, spec, existing)
    assert [(r.k, r.name, r.x) for r in accepted.collect()] == [(4, None, None)]
    reasons = {(r.k, r.name): r.reason for r in rejects.collect()}
    assert reasons[(1, "abc")] == "key already in the table"
    assert reasons[(2, "abcd")] == "name longer than 3"
    assert reasons[(3, "a")] == reasons[(3, "b")] == "key repeats within the batch"
    assert reasons[(None, "c")] == "key k is null"
    assert reasons[(None, "d")] == "k does not cast to bigint"
    with pytest.raises(ValueError):
        check_batch(batch.drop("x"), spec)


def test_append_writes_whole_rows_twice_at_most(spark, tmp_path):
    spec = TableSpec("t", (("k", "bigint", None), ("name", "string", 80)), key=("k",))
    batch = spark.range(20_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
    store = TableStore(spark, str(tmp_path))
    assert tables.conform_and_append(store, spec, batch.union(batch.limit(1))).count() == 19_999
    assert store.read("t_rejects").count() == 2
    size = {d.name: sum(f.stat().st_size for f in d.rglob("*.parquet")) for d in tmp_path.iterdir()}
    assert sum(size.values()) < 2.5 * size["t"]


def test_delete_by_key_strips_directories_and_survives_reread(spark, store):
    rows = spark.createDataFrame(
        [("a.csv", 1), ("a.csv", 1), ("b.csv", 2), ("c.csv", 3)], "source_file string, expnum bigint"
    )
    current = store.create("zp", rows)
    keys = spark.createDataFrame([("/some/dir/a.csv",), ("c.csv",)], "name string")
    kept = store.replace("zp", tables.delete_by_key(current, keys, "source_file", "name"))
    assert [r.source_file for r in store.read("zp").collect()] == ["b.csv"]
    assert kept.count() == 1
    by_expnum = tables.delete_by_key(rows, spark.createDataFrame([(1,)], "expnum long"))
    assert sorted(r.expnum for r in by_expnum.collect()) == [2, 3]


def test_set_status_leaves_other_rows(spark):
    ledger = spark.createDataFrame([("a", "processed"), ("b", "processed")], "filename string, status string")
    names = spark.createDataFrame([("a",), ("a",)], "filename string")
    out = {r.filename: r.status for r in tables.set_status(ledger, "uploaded", names).collect()}
    assert out == {"a": "uploaded", "b": "processed"}


def test_loads_are_idempotent(spark, sf0001, store):
    a = Archive(spark, sf0001)
    first = loads.load_exposures(store, a.listing, a.table("raw_headers"), a.log).table.count()
    set_aside = store.read("exposure_quarantine").count()
    held = raw_exposure_files(a.listing).select("expnum").distinct().count()
    assert first + store.read("exposure_rejects").count() + set_aside == held
    again = loads.load_exposures(store, a.listing, a.table("raw_headers"), a.log)
    assert again.appended.count() == 0 and again.table.count() == first
    assert store.read("exposure_quarantine").count() == set_aside
    assert again.table.groupBy("expnum").count().where("count > 1").count() == 0

    ledger_rows = loads.load_ledger(store, a.listing, a.jobs, a.exposures).table.count()
    rerun = loads.load_ledger(store, a.listing, a.jobs, a.exposures)
    assert rerun.appended.count() == 0 and rerun.table.count() == ledger_rows

    dry = loads.load_images(store, store.read(LEDGER.name, LEDGER), a.table("image_headers"), dry_run=True)
    assert dry.appended.count() > 0 and not store.exists("image")
    images = loads.load_images(store, store.read(LEDGER.name, LEDGER), a.table("image_headers")).table.count()
    assert loads.load_images(store, store.read(LEDGER.name, LEDGER), a.table("image_headers")).table.count() == images


def test_chosen_exposures_and_files_load_again(spark, sf0001, store):
    a = Archive(spark, sf0001)
    whole = loads.load_ledger(store, a.listing, a.jobs, a.exposures).table
    rows = whole.count()
    chosen = whole.where("filetype = 'fullcat'").select("expnum").distinct().orderBy("expnum").limit(1)
    expected = whole.join(chosen, "expnum", "left_semi").count()
    again = loads.load_ledger(store, a.listing, a.jobs, a.exposures, chosen, force=True)
    assert again.appended.count() == expected and again.table.count() == rows

    # A catalog the ledger does not know is registered when it is named, and loads again only by force.
    name = again.table.where("filetype = 'fullcat'").first().filename
    named = spark.createDataFrame([(name,)], "filename string")
    store.replace(LEDGER.name, tables.delete_by_key(again.table, named, "filename"))
    inputs = (store, a.table("catalog_objects"), a.table("catalog_headers"), named)
    loaded = loads.load_objects(*inputs, listing=a.listing).table.count()
    assert store.read(LEDGER.name).where(f"filename = '{name}'").count() == 1
    assert loads.load_objects(*inputs).appended.count() == 0
    assert loads.load_objects(*inputs, force=True).appended.count() == loaded == store.read("objects").count()


def test_load_objects_fails_bad_catalogs_alone(spark, sf0001, store):
    a = Archive(spark, sf0001)
    loads.load_ledger(store, a.listing, a.jobs, a.exposures)
    ledger = store.read(LEDGER.name, LEDGER)
    catalogs = [r.filepath for r in loads.ledger.ledger_paths(ledger).where("filetype = 'fullcat'").limit(2).collect()]
    assert len(catalogs) == 2
    # Made-up detections: one good catalog, one with an eleven-aperture object.
    good, bad = catalogs
    schema = "catalog string, number int, alphawin_j2000 double, deltawin_j2000 double, flux_aper array<float>, " \
             "fluxerr_aper array<float>, flags int, imaflags_iso int"
    objects = spark.createDataFrame(
        [(good, 1, 10.0, -5.0, [1.0] * 12, [0.1] * 12, 0, 0), (good, 2, 10.1, -5.1, [2.0] * 12, [0.2] * 12, 0, 0),
         (bad, 1, 11.0, -6.0, [1.0] * 12, [0.1] * 12, 0, 0), (bad, 2, 11.1, -6.1, [1.0] * 11, [0.1] * 11, 0, 0)],
        schema,
    )
    heads = spark.createDataFrame(
        [(good, [f"EXPNUM  = {1:>20d}".ljust(80), "END".ljust(80)]), (bad, ["END".ljust(80)])],
        "path string, cards array<string>",
    )
    result = loads.load_objects(store, objects, heads)
    assert sorted((r.filename, r.object_number) for r in result.table.collect()) == [
        (os.path.basename(good), 1), (os.path.basename(good), 2)
    ]
    status = {r.filename: r.status for r in store.read(LEDGER.name, LEDGER).collect()}
    assert status[os.path.basename(good)] == "uploaded" and status[os.path.basename(bad)] == "failed"
    again = loads.load_objects(store, objects, heads)
    assert again.table.count() == 2


def test_load_tag_sources_and_key(spark, store):
    ids = spark.createDataFrame([(5,), (5,), (6,)], "expnum long")
    when = dt.datetime(2023, 1, 1)
    first = loads.load_tag(store, "T", "me", when, ids=ids)
    assert sorted(r.expnum for r in first.appended.collect()) == [5, 6]
    more = spark.createDataFrame([(6,), (7,)], "expnum long")
    second = loads.load_tag(store, "T", "me", when, sql=more)
    assert [r.expnum for r in second.appended.collect()] == [7]
    table = store.read(PROCTAG.name, PROCTAG)
    assert table.count() == 3 and table.select("expnum", "tag").distinct().count() == 3
    with pytest.raises(loads.TwoSources):
        loads.load_tag(store, "T", "me", when, sql=more, ids=ids)


def test_named_catalogs_load_once_unless_forced(spark, sf0001, store):
    """Two given catalogs under other directories, one of them twice, and two names that are no catalogs."""
    a = Archive(spark, sf0001)
    objects, heads = a.table("catalog_objects"), a.table("catalog_headers")
    first, second = [r[0] for r in heads.join(objects.where("size(flux_aper) = 12"), heads.path == objects.catalog).select("path").distinct().orderBy("path").limit(2).collect()]
    paths = spark.createDataFrame([(p,) for p in (first, "/zz/" + first.rsplit("/", 1)[1], second, "/a/notes.txt", "/a/Merg_allZP_D00200001_r1p1.csv", None)], "path string")

    loaded = loads.load_named_catalogs(store, paths, objects, heads)
    assert {r.path for r in loaded.rejected.collect()} == {"/a/notes.txt", "/a/Merg_allZP_D00200001_r1p1.csv"}
    files = {r.path: r for r in loaded.files.collect()}
    assert set(files) == {first, second} and all(r.newly_registered for r in files.values())
    before = sorted(map(repr, store.read("objects").collect()))
    assert len(before) == sum(r.n_objects for r in files.values())

    uploaded = {p for p, r in files.items() if r.status == "uploaded"}
    assert uploaded
    again = {r.path for r in loads.load_named_catalogs(store, paths, objects, heads).files.collect()}
    assert again == set(files) - uploaded
    forced = loads.load_named_catalogs(store, paths, objects, heads, force=True).files.collect()
    assert {(r.path, r.newly_registered, r.n_objects) for r in forced} == {(p, False, r.n_objects) for p, r in files.items()}
    assert sorted(map(repr, store.read("objects").collect())) == before
