"""Learned operators: accuracy on texts they were not taught, odd rows, and the whole pipeline."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import decontaminate, languages, line_quality, mixture, repeats, secret_scan, simhash, toxicity
from skyledger.llm.text import first_words, table

ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "plain words of a text " * 3000), (4, None), (None, "x")]


def share_right(found, labels, column: str, predicted: str) -> float:
    joined = found.where("held_out").join(labels.where(F.col(column).isNotNull()), "doc_id")
    return joined.agg(F.avg((F.col(column) == F.col(predicted)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, sf001):
    docs, labels = table(spark, sf001, "documents"), table(spark, sf001, "labels")
    assert share_right(languages.document_languages(spark, sf001), docs.select("doc_id", "lang"), "lang", "lang_pred") > 0.98
    assert share_right(toxicity.toxic_documents(spark, sf001), labels, "toxic", "predicted") > 0.9
    assert share_right(line_quality.document_quality(spark, sf001), labels, "quality", "predicted") > 0.9


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "ba"]
    lattice, odds = languages.Lattice(pieces), np.array([[0.1], [0.2], [0.15], [0.25], [0.1], [0.15], [0.05], [0.0]])
    word, total = "▁abba", 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [*(k + 1 for k, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        total += math.prod(odds[pieces.index(p), 0] if p in pieces else 0.0 for p in parts)
    assert languages.word_scores([word], lattice, odds)[0, 0] == pytest.approx(math.log(total))


def test_folding_undoes_disguises():
    # A mild made-up insult in disguise: digits and Cyrillic letters for Latin ones.
    assert toxicity.folded_words("You 1d10t, сlоwn 42") == ["you", "idiot", "clown", "42"]


def test_line_marginals_match_enumeration():
    field = line_quality.LineField(np.zeros(line_quality.FEATURES), np.array([[0.4, -0.3], [0.1, 0.6]]))
    votes = np.array([[0.5, -1.0, 2.0]])
    weights = {
        y: math.exp(sum(v * (s - 0.5) for v, s in zip(votes[0], y, strict=True)) + sum(field.moves[a, b] for a, b in zip(y, y[1:], strict=False)))
        for y in itertools.product([0, 1], repeat=3)
    }
    expected = [sum(w for y, w in weights.items() if y[k]) / sum(weights.values()) for k in range(3)]
    assert field.marginals(votes, np.array([3]))[0][0] == pytest.approx(expected)


def test_learned_operators_take_odd_rows(spark, documents):
    docs = documents(ODD)
    teach = docs.withColumns({"lang": F.lit("en"), "toxic": F.lit(0), "quality": F.lit(1)})
    found = docs.select("doc_id", "text", languages.language_of(F.col("text"), languages.learned_from(teach)).alias("l")).collect()
    assert {r.l.lang for r in found if r.text in (None, "", "123 !?")} == {"und"}
    field, empty = line_quality.learn_quality(teach)
    lexicon = toxicity.learn_lexicon(teach)
    scores = docs.select(toxicity.toxicity_of(F.col("text"), lexicon), line_quality.quality_of(F.col("text"), field, empty)).collect()
    assert len(scores) == len(ODD) and all(0 <= x <= 1 for r in scores for x in r)


def test_operators_take_empty_tables(spark, documents):
    none = documents([]).withColumn("source", F.lit("a"))
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated_words(none, items).count() == 0
    for operator in (repeats.without_repeats, simhash.near_duplicates, secret_scan.find_secrets, mixture.mix):
        assert operator(none).count() == 0
    assert languages.learned_from(none.withColumn("lang", F.lit("en"))) is None


def test_pipeline_keeps_clean_documents(spark, sf0001, sf001):
    docs = table(spark, sf001, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
    assert 0.8 * before < corpus_pipeline.run(spark, sf001).count() <= before


def test_pipeline_stages_take_repeated_rows_and_nulls(spark, sf0001):
    rows = [(1, "a b c d e", "en", "s", 9), (1, "a b c d e", "en", "s", 9), (2, None, None, None, None), (None, "f g h i j", "en", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    counts = [stage(spark, docs, sf0001).count() for _, stage in corpus_pipeline.STAGES]
    # Fifteen words are one block of sixteen, and the larger source gets it: three copies of five words, and one word.
    assert counts == [3, 3, 4, 4, 4]


def test_mixed_texts_meet_the_targets(spark, sf0001):
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(50 + k % 7)), "hot" if k % 10 else "rare") for k in range(300)]
    rows += [(0, rows[0][1], "hot"), (900, None, "hot"), (901, " \n", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    mixed = corpus_pipeline.mixed_sources(spark, docs, sf0001).collect()
    words, target, whole = Counter(), {}, {r[1] for r in rows}
    for r in mixed:
        assert r.taken == len(r.text.split()) and r.n_chars == len(r.text)
        assert any(text.startswith(r.text) for text in whole if text)
        words[r.source] += r.taken
        target[r.source] = r.target
    size = {s: sum(len((t or "").split()) for _, t, of in rows if of == s) for s in target}
    assert target["rare"] > 2 * size["rare"] and target["hot"] < 0.8 * size["hot"]  # one is repeated, the other cut
    assert all(abs(words[s] - t) <= 16 for s, t in target.items())
    assert sum(r.text not in whole for r in mixed) <= len(target)


def test_pipeline_keeps_texts_of_unlabelled_tables(spark, sf0001):
    rows = [(1, "plain words"), (2, "123 !?"), (3, None), (4, ""), (5, "слова")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, sf0001).collect()} == {1, 5}


def test_first_words_keep_their_white_space(spark):
    text = F.lit(" one\n\ttwo  three\n")
    got = spark.range(1).select(*[first_words(text, F.lit(n)) for n in (1, 2, 3)]).first()
    assert tuple(got) == ("one", "one\n\ttwo", "one\n\ttwo  three")
