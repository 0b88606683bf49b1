"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: accents go, look-alike letters of other scripts and
digits inside words become the Latin letters they stand for. The lexicon holds
word beginnings that labelled toxic texts use far more than others. Longer
entries without weight are exceptions: harmless words that begin like a toxic
one, and harmless phrases of two words around one. A text's weight per word and its total weight give a probability.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import broadcast_up_to, crc_fold, drawn_labels, settled, table

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("авеікмнорстухѕјαεικνορτυχ", "abeikmhopctyxsjaeiknoptux")
# Digits and signs that stand for letters inside words.
STAND_INS = str.maketrans("0134578@$", "oieastbas")
WORD = re.compile(r"[^\W_]+(?:[@$]+[^\W_]+)*")
SHORTEST, LONGEST = 4, 9
# Texts of each label that teach the lexicon, at any corpus size.
LABELLED_ROWS = 6_000


def folded_words(text: str) -> list[str]:
    """The words of a text with disguises undone; numbers stay numbers."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).translate(LOOK_ALIKES)
    return [w if w.isalpha() or w.isdigit() else w.translate(STAND_INS) for w in WORD.findall(text)]


def entries(words: list[str]) -> set[str]:
    """Lexicon entries a text could match: the beginnings of its words, and whole words between spaces."""
    distinct = set(words)
    starts = {f" {w[:n]}" for w in distinct for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
    return starts | {f" {w} " for w in distinct if len(w) >= SHORTEST}


def phrases(words: list[str], telling: dict[str, float]) -> set[str]:
    """Pairs of neighbouring words of a text, as entries, of which one matches a ``telling`` entry."""

    def tells(word: str) -> bool:
        return f" {word} " in telling or any(f" {word[:n]}" in telling for n in range(SHORTEST, min(len(word), LONGEST) + 1))

    known = {w: tells(w) for w in set(words)}
    return {f" {a}  {b} " for a, b in zip(words, words[1:], strict=False) if known[a] or known[b]}


@dataclass
class ToxicLexicon:
    """Entries with their weights (0 for exceptions), and the logistic curve over :meth:`measures`."""

    weights: dict[str, float]
    curve: np.ndarray

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in (self.weights or {"\0": 0.0}).items():
            automaton.add_word(entry, weight)
        automaton.make_automaton()
        return automaton

    @staticmethod
    def measures(text: str | None, matcher: ahocorasick.Automaton) -> tuple[float, float, float]:
        """1, the matched weight per thousand words and the whole matched weight, both as logarithms."""
        words = folded_words(text or "")
        # Both spaces around every word belong to it, so that a match never takes the next word's.
        total = sum(weight for _, weight in matcher.iter_long(f" {'  '.join(words)} "))
        return 1.0, float(np.log1p(1000 * total / max(len(words), 1))), float(np.log1p(total))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return beta


def learn_lexicon(
    labelled: DataFrame,
    label: str = "toxic",
    text: str = "text",
    row_id: str = "doc_id",
    rows_per_label: int = LABELLED_ROWS,
    most_entries: int = 20_000,
    evidence: float = 14.0,
    sizes: dict[int, int] | None = None,
) -> ToxicLexicon:
    """A lexicon from labelled texts: 1 is toxic, 0 is not, null is left out.

    About ``rows_per_label`` texts of each label, drawn by a hash of their id,
    teach it: two thirds the entries, one third the curve. An entry needs a log
    ratio of at least 1 between its shares of toxic and other texts, and that
    ratio times its toxic texts must reach ``evidence``. ``sizes`` counts all
    labels if ``labelled`` is already such a draw. Without labels of both
    kinds every text scores 0.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("label"), F.col(text).alias("text"), F.xxhash64(F.col(row_id).cast("string")).alias("draw")
    )
    sizes = sizes or {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicLexicon({}, np.array([-30.0, 0.0, 0.0]))
    share = F.when(F.col("label") == 1, rows_per_label / sizes[1]).otherwise(rows_per_label / sizes[0])
    drawn = rows.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).withColumn(
        "part", F.pmod(F.shiftright("draw", 20), F.lit(3))
    )

    def weighed(entries_of: Callable[[list[str]], set[str]]) -> DataFrame:
        """Each entry with the texts of both labels that hold it, and its log ratio."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
                for at, body in zip(batch["label"], batch["text"], strict=True):
                    seen[at].update(entries_of(folded_words(body or "")))
                for at, counts in ((at, counts) for at, counts in seen.items() if counts):
                    yield pd.DataFrame({"entry": list(counts), "label": at, "n": list(counts.values())}, columns=["entry", "label", "n"])

        counted = drawn.where("part > 0").select("label", "text").mapInPandas(count, "entry string, label int, n long")
        totals = [F.sum(F.when(F.col("label") == at, F.col("n")).otherwise(0)).alias(name) for at, name in ((1, "toxic"), (0, "clean"))]
        return counted.groupBy("entry").agg(*totals).withColumn("weight", weight)

    of_part = {(r["label"], r["taught"]): r["count"] for r in drawn.groupBy("label", (F.col("part") > 0).alias("taught")).count().collect()}
    toxic, clean = of_part.get((1, True), 0), of_part.get((0, True), 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = (F.col("weight") >= 1) & (F.col("weight") * F.col("toxic") >= evidence)
    harmless = (F.col("weight") < 0.5) & (F.col("clean") >= 3)
    counted = settled(weighed(entries))
    strongest = counted.where(telling).orderBy(F.desc(F.col("weight") * (F.col("toxic") + F.col("clean"))), "entry")
    found = {r["entry"]: r["weight"] for r in strongest.limit(most_entries).collect()}
    # Only harmless entries that would take a match from a telling one are of use; the drawn texts bound their number.
    starts = [(e,) for e in found if not e.endswith(" ")]
    longer = F.explode(F.transform(F.sequence(F.lit(SHORTEST + 1), F.length("entry") - 1), lambda n: F.substring("entry", F.lit(1), n)))
    words = counted.where(harmless & (F.length("entry") > SHORTEST + 1)).select("entry", longer.alias("start"))
    words = words.join(drawn.sparkSession.createDataFrame(starts, "start string"), "start").select("entry").distinct()
    pairs = weighed(lambda words: phrases(words, found)).where(harmless).select("entry")
    exceptions = {r["entry"]: 0.0 for r in words.union(pairs).collect() if r["entry"] not in found}
    lexicon = ToxicLexicon(found | exceptions, np.zeros(3))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = lexicon.matcher()
        for batch in batches:
            x = np.array([lexicon.measures(t, matcher) for t in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"rate": x[:, 1], "total": x[:, 2], "label": batch["label"].to_numpy()})

    held = drawn.where("part = 0").select("label", "text").mapInPandas(measure, "rate double, total double, label int").toPandas()
    if held["label"].nunique() < 2:
        return ToxicLexicon(lexicon.weights, np.array([-3.0, 1.0, 0.5]))
    x = np.column_stack([np.ones(len(held)), held["rate"], held["total"]])
    # The draw favours the rarer label; the curve is moved back to the shares of all labelled texts.
    curve = logistic(x, held["label"].to_numpy(float))
    drawn_odds = held["label"].mean() / (1 - held["label"].mean())
    curve[0] += np.log(sizes[1] / sizes[0] / drawn_odds)
    return ToxicLexicon(lexicon.weights, curve)


def toxicity_of(text: Column, lexicon: ToxicLexicon) -> Column:
    """Probability from 0 to 1 that a text is toxic.

    Null and empty texts match nothing and get the lowest one. Whole texts are
    read. Texts that repeat agree; an empty table gives an empty result, and
    other columns play no part.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in batches:
            x = np.array([lexicon.measures(t, matcher) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ lexicon.curve, -30, 30))))

    return score(text)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, marked ``held_out``, taught the lexicon nothing."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(crc_fold(F.col("doc_id"), 5) != 0)
    drawn, sizes = drawn_labels(labels, "toxic", "doc_id", LABELLED_ROWS)
    lexicon = learn_lexicon(docs.join(broadcast_up_to(drawn, 10 * LABELLED_ROWS), "doc_id"), rows_per_label=LABELLED_ROWS, sizes=sizes)
    scored = docs.select("doc_id", (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity_of(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
