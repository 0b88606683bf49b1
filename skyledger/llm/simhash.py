"""SimHash near-duplicates by tiled exact comparison.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes. Equal fingerprints are compared once. Two fingerprints within the
radius differ in at most ``radius`` of ``radius + 2`` parts of their bits, so
they agree in two parts at least; each pair of parts deals the fingerprints
into blocks. Inside a block, tiles of bounded size are compared with exclusive
or and bit counts; tile pairs whose population counts differ beyond the radius
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.text import row_key, settled, table

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; zero if it has no words."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    line = b" ".join(words)
    starts = [0, *ends[: max(len(words) - shingle_words, 0)]]
    cuts = map(slice, starts, (e - 1 for e in ends[min(shingle_words, len(words)) - 1 :]))
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, cuts), repeat(42)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash column of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def local_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles as a forest: each linked fingerprint with the smallest of its local group."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= radius
    i, j = np.nonzero(near)
    i, j = i[left[i] != right[j]], j[left[i] != right[j]]
    if not len(i):
        return left[:0], left[:0]
    nodes, place = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = place[: len(i)], place[len(i) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(distinct: DataFrame, radius: int = 3, tile: int = 1024) -> DataFrame:
    """Links that join every two fingerprints within ``radius`` bits, directly or through others: ``a, b``.

    ``distinct`` holds each fingerprint once, as ``fingerprint``.
    """
    parts = radius + 2
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (x | y for x, y in combinations(masks, 2))]
    blocks = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    dealt = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(blocks).alias("block"))
    # Blocks beyond one tile are cut by population count, and further by hash where one count still holds too many.
    counts = dealt.groupBy("block", "ones").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("block").agg(F.sum("n").alias("size"), F.map_from_entries(F.collect_list(F.struct("ones", "n"))).alias("per_count"))
    large = sizes.where(F.col("size") > tile).drop("size")
    shared = sizes.where(F.col("size") > 1).select("block", F.col("size") > tile)
    cut = F.when(
        F.col("per_count").isNotNull(),
        F.struct(
            F.col("ones").alias("count"),
            F.pmod(F.xxhash64("fingerprint"), F.ceil(F.coalesce(F.try_element_at("per_count", F.col("ones")), F.lit(1)) / tile)).alias("slice"),
        ),
    ).otherwise(F.struct(F.lit(-1).alias("count"), F.lit(0).cast("bigint").alias("slice")))
    tiles = settled(
        dealt.join(shared.select("block"), "block", "left_semi")
        .join(large, "block", "left")
        .groupBy("block", cut.alias("cut"))
        .agg(F.collect_list("fingerprint").alias("rows"), F.min("ones").alias("least"), F.max("ones").alias("most"))
    )
    left, right = (tiles.select("block", *[F.col(c).alias(f"{c}_{side}") for c in ("cut", "rows", "least", "most")]) for side in "ab")
    pairs = left.join(right, "block").where(
        (F.col("cut_a") <= F.col("cut_b"))
        & (F.col("least_b") - F.col("most_a") <= radius)
        & (F.col("least_a") - F.col("most_b") <= radius)
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [
                local_links(np.asarray(a, np.int64), np.asarray(b, np.int64), radius)
                for a, b in zip(batch["rows_a"], batch["rows_b"], strict=True)
            ]
            if links:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in links]), "b": np.concatenate([y for _, y in links])})

    return pairs.select("rows_a", "rows_b").mapInPandas(compare, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node, root``.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. The number of
    rounds grows with the logarithm of the longest chain. Links meet in merge joins: broadcasts of every round would
    pile up in the driver's memory.
    """
    links = settled(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    last = None
    while True:
        both = links.union(links.select("root", "node")).toDF("at", "to")
        smallest = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("root"))
        large = both.join(smallest.hint("merge"), "at").where(F.col("to") > F.col("at")).select(F.col("to").alias("node"), "root").distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        moved = large.join(smallest.hint("merge"), "node")
        links = settled(
            moved.where("root != least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(smallest.select("node", "least"))
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == last:
            return links
        last = now


def near_duplicates(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Fingerprint and near-duplicate group of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``key`` (of id and text),
    ``fingerprint`` (a signed 64-bit number), ``component_id`` (the smallest id
    reachable over links of at most ``radius`` differing bits) and
    ``kept_key`` (the key of the group's first row, by id).

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. A null id is larger than all others; a group of only null ids has a
    null component. Rows that repeat are in one group. An empty table gives an
    empty result. Other columns are ignored, whatever their names.
    """
    known = settled(
        docs.select(
            F.col(row_id).alias("doc_id"),
            row_key(F.col(row_id), F.col(text)).alias("key"),
            fingerprints(F.col(text), shingle_words).alias("fingerprint"),
        )
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key"))
    distinct = settled(known.groupBy("fingerprint").agg(first.alias("first")))
    roots = connected(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.drop("first").join(groups, "root").select(F.col("fingerprint").alias("of"), "first")
    return known.join(named, F.col("fingerprint") == F.col("of")).select(
        "doc_id", "key", "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("kept_key")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
