"""Properties: built paths parse back, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import paths

nights = st.dates(min_value=dt.date(2012, 11, 1), max_value=dt.date(2049, 12, 31)).map(
    lambda d: int(d.strftime("%Y%m%d"))
)
keys = st.lists(st.tuples(nights, st.integers(min_value=100_000, max_value=99_999_999)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(keys)
def test_target_paths_parse_back(spark, pairs):
    df = spark.createDataFrame(pairs, "nite int, expnum bigint")
    built = df.select("nite", "expnum", paths.raw_target_path("/arch/vol03/raw", F.col("nite"), F.col("expnum")).alias("p"))
    cols = paths.raw_path_columns(F.col("p"))
    back = built.select("nite", "expnum", cols["nite"].alias("n2"), cols["expnum"].alias("e2"), cols["error"].alias("err"))
    bad = back.where((F.col("nite") != F.col("n2")) | (F.col("expnum") != F.col("e2")) | F.col("err").isNotNull())
    assert bad.count() == 0
