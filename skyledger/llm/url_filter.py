"""URL filtering by host and path rules through hashed expressions.

A rule names a host (which stands for its subdomains too) and a path prefix.
Each URL is expanded into the host suffixes and path prefixes a rule could
have. URL expressions and rules are joined on the first hexadecimal digits of
their SHA-256 digests and confirmed by the full digest; the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import ascii_lower, table

# Verdict, host and path of each rule of the registered job.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """``rules`` as the table that :func:`judge_urls` takes."""
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, host string, path string")


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """Host, path, deciding rule and verdict of each URL: ``page_id, host, path, rule, verdict``.

    A rule fits if the URL's host equals its host or ends with ``.`` and its
    host, and the URL's path starts with its path. The longest fitting rule
    decides (host and path together; then the longer host; then a block).
    URLs that no rule fits get ``default`` and a null rule.

    A null URL, or one without ``://``, has an empty host and path, and no
    rule with a host fits it. Rows equal in id and URL are judged once each:
    every row of ``pages`` gives one row. An empty rule table leaves every
    verdict at the default. Other columns are ignored, whatever their names.
    """
    sizes = rules.select(F.length("path").alias("size")).distinct().orderBy("size")
    lengths = [r["size"] for r in sizes.collect() if r["size"] is not None]  # one number per distinct path length
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .select("verdict", ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("rule_verdict"))
        .withColumn("rule_digest", digest)
        .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None)])
    expressions = F.flatten(
        F.transform(
            suffixes,
            lambda h: F.transform(F.array_compact(prefixes.cast("array<string>")), lambda p: F.sha2(F.concat_ws("\n", h, p), 256)),
        )
    )
    # Equal id and URL give equal rows: they are counted, judged once, and given back as often as they came.
    known = parts.groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("copies"))
    asked = known.withColumn("digest", F.explode_outer(expressions)).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS)
    )
    same = (F.col("prefix") == F.col("rule_prefix")) & (F.col("digest") == F.col("rule_digest"))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        F.col("rule_verdict").alias("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    judged = (
        asked.join(listed, same, "left")
        .groupBy("page_id", "host", "path")
        .agg(F.max(F.when(F.col("rule_host").isNotNull(), rank)).alias("best"), F.max("copies").alias("copies"))
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(table(spark, folder, "pages"), rule_table(spark))


# The same verdicts by direct comparison of every URL with every rule.
JUDGED_PAGES_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), best AS (
    SELECT p.page_id, p.host, p.path,
           max({'n': length(r.host || r.path), 'rule': r.host || r.path, 'verdict': r.verdict})
               FILTER (r.host IS NOT NULL) AS b
    FROM parts p LEFT JOIN rules r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    GROUP BY ALL
)
SELECT page_id, host, path, b.rule AS rule, coalesce(b.verdict, 'allow') AS verdict FROM best
"""
