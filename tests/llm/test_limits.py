"""Long texts, rare words and other inputs that an operator must not cut short (all made up)."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import languages, line_quality, secret_scan, toxicity


def test_long_runs_of_letters_sum_all_segmentations():
    """A run of many stretches, against a plain sum over all ways to cut it, in logarithms."""
    draw = random.Random(4)
    pieces = ["▁a", "a", "b", "ab", "aab", "bbabbaabbaabbaab"]
    lattice = languages.Lattice(pieces)
    odds = np.append(np.random.default_rng(2).random((len(pieces) + 1, 2)) * 0.01, np.zeros((1, 2)), 0)
    words = ["▁" + "".join(draw.choice("ab") for _ in range(n)) + "bbabbaabbaabbaab" * 3 for n in (0, 20, 31, 32, 33, 100, 900)]
    for word, got in zip(words, languages.word_scores(words, lattice, odds), strict=True):
        sums = np.full((len(word) + 1, 2), -np.inf)
        sums[0] = 0
        for end in range(1, len(word) + 1):
            for size in range(1, min(end, 16) + 1):
                part = word[end - size : end]
                place = pieces.index(part) if part in pieces else len(pieces) if size == 1 else None
                if place is not None:
                    sums[end] = np.logaddexp(sums[end], sums[end - size] + np.log(odds[place]))
        assert got == pytest.approx(sums[-1])


def test_thousands_of_secrets_in_one_text(spark):
    # Made-up credentials.
    keys = [f"{k:032x}" for k in range(8_000)]
    docs = spark.createDataFrame([(1, " and ".join(keys)), (2, "token=abcdef1 end"), (3, None)], "doc_id long, text string")
    began = time.monotonic()
    found = secret_scan.find_secrets(docs)
    got = {r[0]: r[1] for r in found.select("doc_id", secret_scan.redact(F.col("text"), F.col("secrets"))).collect()}
    assert got == {1: " and ".join(["[secret]"] * len(keys)), 2: "[secret] end", 3: None}
    assert time.monotonic() - began < 90


def test_text_of_very_many_lines_shares_no_pass():
    field = line_quality.LineField(np.ones(line_quality.FEATURES) * 0.01, np.zeros((2, 2)))
    lengths = [3] * 300 + [200_000]
    batches = list(field.batched([np.ones((n, line_quality.FEATURES)) for n in lengths]))
    assert sorted(k for part, *_ in batches for k in part) == list(range(301))
    assert max(good.size for _, _, good, _ in batches) == 200_000


def test_harmless_phrases_and_rare_words_are_exceptions(spark):
    # Made-up words: "grumbo" is toxic by itself, but not in "grumbo cheese", nor at the start of "grumbolite".
    draw = random.Random(1)
    filler = lambda: " ".join(f"w{draw.randrange(300)}" for _ in range(20))
    rows = [(k, f"{filler()} grumbo {filler()}", 1) for k in range(300)]
    rows += [(1000 + k, f"{filler()} {['grumbo cheese', 'grumbolite', ''][min(k % 30, 2)]} {filler()}", 0) for k in range(900)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), most_entries=50)
    weight = lambda text: lexicon.measures(text, lexicon.matcher())[2]
    assert weight("so grumbo today") > 0
    assert weight("some grumbo cheese today") == weight("grumbolite is a stone") == 0
