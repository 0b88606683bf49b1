"""Hand-written rows at the edges of what jobs promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import enrich, inventory, search
from skyledger.operators.ledger import catalog_object_counts
from skyledger.sources import inventories
from skyledger.sources.idlists import clean_id_lines
from skyledger.sources.zeropoints import read_zeropoint_csvs


def test_id_lines_lose_tabs_and_comments(spark):
    lines = spark.createDataFrame([("\t 123 \t# blocked",), ("#",), (" \t",), ("7",)], "line string")
    assert [r.value for r in clean_id_lines(lines).collect()] == ["123", "7"]


def test_csv_export_reads_back_equal(spark, tmp_path):
    rows = [(" padded ", "", 1), (None, 'quote " and\nline', None), ("\\N?", "a,b", 3)]
    table = spark.createDataFrame(rows, "a string, b string, n int")
    inventories.inventory_export(table, str(tmp_path / "out"), "csv")
    back = inventories.read_inventory_export(spark, str(tmp_path / "out"), "csv", table.schema)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_search_compares_the_instrument_exactly(spark):
    columns = "instrument string, obs_type string, proc_type string, caldat date, exposure double, filter string"
    rows = [(name, "object", "raw", dt.date(2019, 1, 1), 90.0, "g DECam") for name in ("decam", "DECam", None)]
    found = search.archive_search(spark.createDataFrame(rows, columns), tstop=dt.date(2020, 1, 1))
    assert {r.instrument for r in found.collect()} == {"decam", None}


def test_object_counts_look_at_fluxes_only(spark):
    objects = spark.createDataFrame(
        [("/p/100/101/c", 1, [1.0] * 12, [1.0] * 11), ("/p/100/101/c", 2, [1.0] * 11, [1.0] * 12)],
        "catalog string, number int, flux_aper array<float>, fluxerr_aper array<float>",
    )
    headers = spark.createDataFrame([("/p/100/101/c", ["EXPNUM  =                  101", "END"])], "path string, cards array<string>")
    row = catalog_object_counts(objects, headers).first()
    assert (row.expnum, row.n_objects, row.n_bad, row.loadable) == (101, 2, 1, False)


def test_missing_product_directories_are_reported(spark):
    listing = [("/p/100/101", None, True, False, False, 1, "product"), ("/p/100/101/D00000101_g_01_r1p01_immask.fits.fz", 5, False, False, False, 1, "product")]
    table = spark.createDataFrame(
        [(*r, dt.datetime(2020, 1, 1)) for r in listing],
        "path string, length long, is_dir boolean, is_link boolean, target_exists boolean, root_rank int, tree string, modified timestamp",
    )
    wanted = spark.createDataFrame([(101,), (102,)], "expnum long")
    found = {(r.expnum, r.path, r.missing) for r in inventory.product_inventory(table, "immask", wanted).collect()}
    assert found == {(101, listing[1][0], False), (102, None, True)}


def test_a_crowded_catalog_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    catalog = F.concat(F.lit("/p/100/101/c"), F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 60))
    twelve = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.rand(1).cast("float"))
    objects = spark.range(0, 30_000, 1, 8).select(catalog.alias("catalog"), F.col("id").cast("int").alias("number"), twelve.alias("flux_aper"), twelve.alias("fluxerr_aper"))
    cards = F.array(F.lit("EXPNUM  =                  101"), F.lit("END"))
    headers = objects.select(F.col("catalog").alias("path")).distinct().select("path", cards.alias("cards"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = enrich.loadable_objects(objects, headers)
        assert len(rows.collect()) == 30_000
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_every_line_of_a_zeropoint_file_is_read(spark, tmp_path):
    (tmp_path / "Merg_allZP_x.csv").write_text("expnum\n" + "101\n" * 5)
    assert read_zeropoint_csvs(spark, str(tmp_path)).count() == 5
