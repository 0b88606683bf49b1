"""Caller SQL over managed and external tables.

Tables are registered as temporary views, so Catalyst plans the caller's
query together with the scans beneath it (pushdown and pruning included).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_scan(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Result of ``query`` with each of ``tables`` visible under its name.

    The result is a typed DataFrame; an empty result keeps its schema.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """An external table over JDBC (the observing log or job database, for instance)."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
