"""The tree of common beginnings of conversations.

Conversations that begin with the same turns share the work of reading them.
Every distinct beginning is a node; the tree tells how many conversations share
it and how many characters that saves.

A conversation becomes a key: fixed-width big-endian ids of its turns, one after
the other. Equal conversations are one key. Keys are dealt to tasks by range, and
each task builds an adaptive radix tree of its own. Only beginnings of a task's
first or last key can go on in another task; what hangs from those is summed
up, and a last, small tree of them completes the result. So a first turn that a
third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.radix_tree import RadixTree
from skyledger.llm.text import share_package, written

# Bytes of a turn id: 12 of a digest of role and text, and 4 for the text's length.
TURN_BYTES = 16
# Turns a task's tree holds on average, at most.
TREE_TURNS = 200_000
# Conversation ids listed in one piece.
PIECE_IDS = 1 << 16

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
RECORD = "key binary, conv_id long, ends_sha256 string, " + ", ".join(f"{c} long" for c in COUNTS)
NODE = f"{RECORD}, depth long, parent_conv_id long, path binary, parent_path binary"


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn in hexadecimal; null role and text are empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))


def listed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One record per distinct conversation from its pieces, which come in order, whatever their number."""
    now, record, ends = None, None, None

    def closed() -> pd.DataFrame:
        return pd.DataFrame([record | {"ends_sha256": ends.hexdigest(), "n_children": 0, "n_leaves": 0, "saved_tokens": 0}])

    for batch in batches:
        done = []
        for same, piece, key, first, count, ids in batch.itertuples(index=False):
            if same != now:
                if record:
                    done.append(closed())
                now, ends = same, hashlib.sha256()
                record = {"key": key, "conv_id": first, "n_convs": 0}
            else:
                ends.update(b",")
            record["n_convs"] += count
            ends.update(ids.encode())
        if done:
            yield pd.concat(done)
    if record:
        yield closed()


def distinct_conversations(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Each distinct conversation once, as a record: its key, smallest id, number and listed ids."""
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "id")
    ids = turns.where("conv_id is not null").select("conv_id", "turn", "role", turn_id(F.col("role"), F.col("text")).alias("id"))
    ids = ids.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(place)), lambda t: t["id"]), "").alias("ids"))
    keys = members.join(ids, "conv_id", "left").select("conv_id", F.unhex(F.coalesce("ids", F.lit(""))).alias("key"))
    pieces = keys.groupBy(F.md5("key").alias("same"), F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.first("key").alias("key"), F.array_sort(F.collect_list("conv_id")).alias("ids")
    )
    pieces = pieces.select("same", "piece", "key", F.col("ids")[0].alias("first"), F.size("ids").cast("long").alias("n"), F.array_join("ids", ",").alias("ids"))
    return pieces.repartition("same").sortWithinPartitions("same", "piece").mapInPandas(listed_ends, RECORD)


def tree_nodes(records: pd.DataFrame, whole: bool) -> pd.DataFrame:
    """The nodes of one tree, and records of what hangs from nodes that other trees may share.

    With ``whole`` there are no other trees: all nodes are complete. Otherwise
    the beginnings of the first and the last key are not; each part that hangs
    from them becomes a record, whose ``key`` is the node's beginning, and its
    topmost nodes name that node by ``parent_path``.
    """
    tree = RadixTree()
    for record in records[["key", "conv_id", "ends_sha256", *COUNTS]].itertuples(index=False):
        tree.insert(bytes(record.key), record)
    shared = set() if whole else {id(n) for key in (min(records["key"]), max(records["key"])) for n in tree.path(bytes(key))}
    rows, below = [], {}
    for node in tree.upwards():
        # Members, smallest id, topmost rows, leaves and saved characters below this point.
        count, first, tops, leaves, saved = 0, math.inf, [], 0, 0
        for child in node.children():
            part = below.pop(id(child))
            count, first, leaves, saved = count + part[0], min(first, part[1]), leaves + part[3], saved + part[4]
            tops = part[2] + tops if len(part[2]) > len(tops) else tops + part[2]
        ends, more = None, 0
        if value := node.value:
            count, first, leaves, saved = count + value.n_convs, min(first, value.conv_id), leaves + value.n_leaves, saved + value.saved_tokens
            ends, more = value.ends_sha256, value.n_children
        last = node.end - node.end % TURN_BYTES
        if id(node) in shared:
            if count:
                path = node.key[:last]
                for row in tops:
                    rows[row]["parent_path"] = hashlib.md5(path).digest()
                rows.append({"key": path, "conv_id": first, "ends_sha256": ends, "n_convs": count, "n_children": len(tops), "n_leaves": leaves, "saved_tokens": saved})
            below[id(node)] = 0, math.inf, [], 0, 0
            continue
        for end in range(last, node.start if node.end else -1, -TURN_BYTES):
            for row in tops:
                rows[row]["parent_conv_id"] = first
            children, leaves = len(tops) + more, leaves if tops or more else 1
            saved += (count - 1) * int.from_bytes(node.key[end - 4 : end], "big")
            rows.append({"conv_id": first, "depth": end // TURN_BYTES, "ends_sha256": ends, "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})
            if more:
                rows[-1]["path"] = hashlib.md5(node.key[:end]).digest()
            ends, more, tops = None, 0, [len(rows) - 1]
        below[id(node)] = count, first, tops, leaves, saved
    kinds = [column.split() for column in NODE.split(", ")]
    return pd.DataFrame({name: pd.array([row.get(name) for row in rows], "Int64" if kind == "long" else object) for name, kind in kinds})


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``members``, if
    given, has the ``conv_id`` of all conversations, also of those without a
    turn. Returns ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below, or the node itself), ``saved_tokens`` (characters that need not
    be read again at this node and below) and ``ends_sha256``, the digest of the
    ids that end here, in order and joined by commas.

    Turns are read in the order of ``turn``, null first; equal ones by role,
    then by content. Rows that repeat are turns of their own. Null role and text
    are empty; rows without ``conv_id`` are left out. No conversations, no
    nodes. Other columns are ignored. A conversation's ids have to fit one row,
    16 bytes a turn; its texts are never gathered.
    """
    share_package(turns.sparkSession)
    members = (turns if members is None else members).select("conv_id").where("conv_id is not null").distinct()
    records = written(distinct_conversations(turns, members))
    size = records.agg(F.sum(F.length("key") / TURN_BYTES + 1)).first()[0] or 0

    def trees(whole: bool):
        def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if parts:
                yield tree_nodes(pd.concat(parts), whole)

        return build

    built = written(records.repartitionByRange(math.ceil(size / TREE_TURNS) or 1, "key").mapInPandas(trees(False), NODE))
    # At most the branches along two keys a task: a small table.
    hanging = built.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in COUNTS]
    )
    top = written(hanging.repartition(1).mapInPandas(trees(True), NODE))
    parents = top.where("path is not null").select(F.col("path").alias("parent_path"), F.col("conv_id").alias("found"))
    closed = built.where("key is null").join(parents, "parent_path", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    nodes = closed.select(top.columns).union(top)
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
