"""Removal of byte strings that occur more than once in a corpus, by hash-compared suffix sorting.

Two equal strings of ``length`` bytes have the same smallest core: of all
``CORE``-byte strings inside, the one with the smallest hash. So only suffixes
that begin at such cores are compared, and only with those of equal cores.

- A span is all the strings that share a core. Spans met twice are repeated whole.
- Where spans around a core differ, their suffixes are merge-sorted. Prefix
  polynomial hashes and binary search find how far two suffixes agree, in
  logarithmic time, and the bytes confirm it. The same search goes backwards.
- Cores with many different surroundings, such as the ends of a passage that
  countless texts share, are settled by counting their strings over the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from hashlib import md5
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.text import table, written

CORE = 50
# Cores with more different spans than this are settled by counting strings.
SORTED_SPANS = 32
BASE = 0x9E3779B97F4A7C15
MODULUS = (1 << 61) - 1
MIX = np.uint64(0xD6E8FEB86659FD93)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of them."""
    return _powers(1 << max(size.bit_length(), 16))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for value in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, value, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on all of their bits."""
    hashes = hashes * MIX
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes ^ (hashes >> np.uint64(29))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, which give the hash of any stretch."""

    def __init__(self, text: bytes):
        self.power, self.inverse = powers(len(text) + 1)
        codes = mixed(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes * self.power[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def cores(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The spans of a text: hash of the core, hash of the span, first string's start, number of strings - 1, core's offset."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 5
    hashes, width = PrefixHashes(text), length - CORE + 1
    starts = np.arange(len(text) - CORE + 1)
    core = hashes.of(starts, starts + CORE)
    # Smallest hash first, then the leftmost: a running minimum over blocks gives that of every window.
    rank = (core >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64)
    padded = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(rank)] = rank
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[: len(rank) - width + 1], ahead[width - 1 : len(rank)]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    more = np.diff(np.append(first, len(at))) - 1
    lead = at[first] - first
    span = mixed(hashes.of(first, first + more + length) + (more * length + lead).astype(np.uint64))
    return core[at[first]].view(np.int64), span.view(np.int64), first, more, lead


def shared_stretches(bodies: list[bytes], leads: list[int], length: int) -> list[tuple[int, int, int]]:
    """Of spans around one core, what each shares with another: ``(span, start, end)`` of ``length`` bytes or more."""
    text = b"".join(bodies)
    ends = list(accumulate(map(len, bodies)))
    begins = [e - len(b) for e, b in zip(ends, bodies, strict=True)]
    cores_at = [b + lead for b, lead in zip(begins, leads, strict=True)]
    sums = list(accumulate(text, lambda h, c: (h * 257 + c + 1) % MODULUS, initial=0))
    power = list(accumulate(range(max(map(len, bodies))), lambda p, _: p * 257 % MODULUS, initial=1))

    def agree(i: int, j: int, most: int, way: int) -> int:
        """How many bytes, up to ``most``, follow (``way`` 1) or precede (-1) both places alike."""
        low, high = 0, most
        while low < high:
            size = (low + high + 1) // 2
            a, b = (i, j) if way > 0 else (i - size, j - size)
            if (sums[a + size] - sums[a] * power[size] - sums[b + size] + sums[b] * power[size]) % MODULUS:
                high = size - 1
            else:
                low = size
        a, b = (i, j) if way > 0 else (i - low, j - low)
        if text[a : a + low] != text[b : b + low]:  # equal hashes of unequal bytes
            pairs = zip(text[i : i + most], text[j : j + most], strict=True) if way > 0 else zip(text[i - most : i][::-1], text[j - most : j][::-1], strict=True)
            low = next((k for k, (x, y) in enumerate(pairs) if x != y), most)
        return low

    def follow(a: int, b: int) -> int:
        return agree(cores_at[a], cores_at[b], min(ends[a] - cores_at[a], ends[b] - cores_at[b]), 1)

    def compare(a: int, b: int) -> int:
        size = follow(a, b)
        return -1 if text[cores_at[a] + size : ends[a]][:1] < text[cores_at[b] + size : ends[b]][:1] else 1

    order = sorted(range(len(bodies)), key=cmp_to_key(compare))  # a merge sort
    common = [follow(a, b) for a, b in zip(order, order[1:], strict=False)]
    found = []
    for k, a in enumerate(order):
        after = length
        for other in range(k + 1, len(order)):
            b = order[other]
            after = min(after, common[other - 1])
            before = agree(cores_at[a], cores_at[b], min(leads[a], leads[b]), -1)
            exact = follow(a, b) if after == length else after
            if before + exact >= length:
                found += [(x, leads[x] - before, leads[x] + exact) for x in (a, b)]
    return found


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given ranges."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > reach[:-1]) if len(starts) else np.zeros(0, bool)
    return starts[opens], reach[np.append(opens[1:], True)] if len(starts) else reach


def repeated_ranges(keyed: DataFrame, length: int) -> DataFrame:
    """Repeated stretches of each text, which may overlap: ``key, size, start, end``.

    ``keyed`` has ``key``, ``size`` (bytes) and ``text`` (binary), one row per text.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                found = [cores(t, length) for t in part["text"]]
                counts = [len(x[0]) for x in found]
                yield pd.DataFrame(
                    {"key": np.repeat(part["key"].to_numpy(), counts), "size": np.repeat(part["size"].to_numpy(), counts)}
                    | {name: np.concatenate(x) for name, x in zip(("core", "span", "first", "more", "lead"), zip(*found, strict=True), strict=True)}
                )

    rows = keyed.where(F.col("size") >= length).mapInPandas(
        find, "key long, size int, core long, span long, first int, more int, lead int"
    )
    by_core, by_span = Window.partitionBy("core"), Window.partitionBy("core", "span")
    place = F.struct("key", "size", "first")
    counted = (
        rows.repartition("core")
        .withColumn("copies", F.count(F.lit(1)).over(by_span))
        .withColumn("one", F.min(place).over(by_span) == place)
        .withColumn("spans", F.round(F.sum(1 / F.col("copies")).over(by_core)).cast("long"))
        .withColumn("open", F.min("copies").over(by_core) == 1)
        .withColumn("whole", F.col("copies") > 1)
        .withColumn("compared", (F.col("spans") > 1) & F.col("open") & F.col("one"))
        .where(F.col("whole") | F.col("compared"))
    )
    known = written(counted.select("key", "size", "core", "spans", "first", "more", "lead", "whole", "compared"))
    whole = known.where("whole").select("key", "size", F.col("first").alias("start"), (F.col("first") + F.col("more") + length).alias("end"))
    asked = known.where("compared").groupBy("key", "size").agg(
        F.collect_list(F.struct("core", "spans", "first", "more", "lead")).alias("asked")
    )
    bodies = (
        keyed.join(asked, ["key", "size"])
        .select("key", "size", "text", F.explode("asked").alias("of"))
        .select("key", "size", "of.*", F.substring("text", F.col("of.first") + 1, F.col("of.more") + length).alias("body"))
    )
    bodies = written(bodies)

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = batch["core"] == batch["core"].iloc[-1]  # its group may go on in the next batch
            rest = batch[last]
            yield compared(batch[~last])
        if rest is not None:
            yield compared(rest)

    def compared(spans: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in spans.groupby("core", sort=False):
            if len(group) > 1:
                keys, sizes, first = group["key"].tolist(), group["size"].tolist(), group["first"].tolist()
                for k, start, end in shared_stretches(group["body"].tolist(), group["lead"].tolist(), length):
                    found.append((keys[k], sizes[k], first[k] + start, first[k] + end))
        return pd.DataFrame(found, columns=["key", "size", "start", "end"]).drop_duplicates()

    few = bodies.where(F.col("spans") <= SORTED_SPANS).drop("spans", "more").repartition("core").sortWithinPartitions("core")
    sorted_out = few.mapInPandas(sort, "key long, size int, start int, end int")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            strings = [[md5(b[k : k + length]).digest() for k in range(len(b) - length + 1)] for b in batch["body"]]
            met = Counter(chain.from_iterable(strings))
            out = [(0, 0, 0, 0, x, n) for x, n in met.items() if n > 1]
            for key, size, first, own in zip(batch["key"], batch["size"], batch["first"], strings, strict=True):
                here = [k for k, x in enumerate(own) if met[x] > 1]
                if here:  # all hold the core, so together they are one stretch
                    out.append((key, size, first + here[0], first + here[-1] + length, None, 0))
                out += [(key, size, first + k, first + k + length, x, 1) for k, x in enumerate(own) if met[x] == 1]
            yield pd.DataFrame(out, columns=["key", "size", "start", "end", "string", "n"])

    # Strings that a batch holds twice are settled there; only the others look for their like elsewhere.
    strings = bodies.where(F.col("spans") > SORTED_SPANS).select("key", "size", "first", "body")
    strings = written(strings.mapInPandas(count, "key long, size int, start int, end int, string binary, n long"))
    twice = strings.where("n > 0").groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    found = strings.where("n = 1").join(twice, "string").unionByName(strings.where("n = 0"))
    counted_out = found.select("key", "size", "start", "end")
    return whole.unionByName(sorted_out).unionByName(counted_out)


def without_repeats(docs: DataFrame, row_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that start anywhere else too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (binary: the remaining bytes
    in order). Strings are judged on the input, overlaps count, and none
    crosses texts.

    Null texts count as empty; texts shorter than ``length`` bytes stay whole.
    A row that repeats another in full is a text of its own, so both lose all
    repeated strings. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.select(
        F.col(row_id).alias("doc_id"),
        F.xxhash64(F.coalesce(F.col(row_id).cast("string"), F.lit("")), body).alias("key"),
        F.octet_length(body).alias("size"),
        body.alias("text"),
    )
    ranges = repeated_ranges(keyed.select("key", "size", "text"), length)
    listed = ranges.groupBy("key", "size").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for body, start, end in zip(texts, starts, ends, strict=True):
            if start is None or not len(start):
                rows.append((0, 0, body))
                continue
            start, end = merged(np.asarray(start), np.asarray(end))
            kept = b"".join(body[a:b] for a, b in zip([0, *end], [*start, len(body)], strict=True))
            rows.append((len(body) - len(kept), len(start), kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return (
        keyed.join(listed, ["key", "size"], "left")
        .select("doc_id", F.col("size").cast("long").alias("n_bytes"), cut("text", F.col("ranges.start"), F.col("ranges.end")).alias("cut"))
        .select("doc_id", "n_bytes", "cut.*")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes met more than once are removed, and a digest of the rest."""
    cut = without_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
