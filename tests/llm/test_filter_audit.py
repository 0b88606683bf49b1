"""The filter audit and its term matrix, against loops over texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from skyledger.llm import filter_audit

ROWS = [
    (1, "word " * 250, "web"),
    (2, " ".join(f"w{k}" for k in range(300)), "web"),
    (3, " ".join(f"w{k}" for k in range(300)), "web"),
    (4, "SHOUT it # out", "web"),
    (5, None, None),
    (6, "", ""),
    (7, "Ärger und\tStreit \x0b A", "books"),
    (7, "Ärger und\tStreit \x0b A", "books"),
    (None, "word " * 250, "books"),
    (9, " ".join(f"v{k % 99}" for k in range(198)) + " x y", "books"),
    (10, "x" * 200_000 + " | y", "web"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (4, 0, 1), (7, 1, None), (None, 1, 1)]


def expected_rows() -> Counter:
    fails, parts = [], {}
    for i, text, source in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copied = any(j is not None and (i is None or j < i) and (t or "") == text for j, t, _ in ROWS)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copied,
        }
        fails.append({f for f, bad in failed.items() if bad})
        parts.setdefault(source or "", []).append(len(fails) - 1)
    good = {i for i, q, _ in LABELS if q == 1 and i is not None}
    toxic = {i for i, _, t in LABELS if t == 1 and i is not None}
    rows = []
    for part, members in parts.items():
        shapley, own = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = list(members)
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                redundant = sum(f in fails[k] for k in members) - len(gone)
                left = [k for k in left if k not in gone]
                shapley[f] += len(gone)
                ids = [ROWS[k][0] for k in gone]
                only = sum(fails[k] == {f} for k in members)
                own.append((part, order, step, len(left), len(gone), redundant, only, sum(i in good for i in ids), sum(i in toxic for i in ids)))
        rows += [(*r, shapley[r[1][r[2] - 1]]) for r in own]
    return Counter(rows)


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(*r, "noise", 1) for r in ROWS], "doc_id long, text string, source string, part string, rows int")


@pytest.mark.parametrize("shard_bytes", [filter_audit.SHARD_BYTES, 3])
def test_audit_matches_loops(spark, texts, shard_bytes):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.order_audit(filter_audit.failed_filters(texts, shard_bytes=shard_bytes), labels)
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert Counter(tuple(r) for r in got.select(columns).collect()) == expected_rows()


def test_matrix_gives_the_words_back(texts):
    matrix, dictionary = filter_audit.term_matrix(texts.select("doc_id", "text"), shard_bytes=200)
    words = {r["column"]: bytes(r["word"]).decode() for r in dictionary.collect()}
    got = []
    for shard in matrix.collect():
        for k, row in enumerate(shard["rows"]):
            entries = range(shard["bounds"][k], shard["bounds"][k + 1])
            got.append((row["doc_id"], frozenset((words[shard["columns"][e]], shard["counts"][e]) for e in entries)))
    assert len(words) == len(set(words.values()))
    assert Counter(got) == Counter((i, frozenset(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")).items())) for i, t, _ in ROWS)


def test_no_documents_no_audit(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_audit(filter_audit.failed_filters(texts.limit(0)), labels).collect() == []
