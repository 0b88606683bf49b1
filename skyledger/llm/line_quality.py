"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features and those of its neighbours vote, and
so do the transitions between lines. The forward-backward algorithm gives each
line's probability of being good; weighted by length, they average to the
document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.text import crc_fold, drawn_labels, table

# Classes of bytes whose share of a line is a feature.
CLASSES = (b"#*$%&<>", b"|", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b" \t")
MEASURES = len(CLASSES) + 5
FEATURES = 1 + 3 * MEASURES
# Texts of each label that teach the field, at any corpus size.
LABELLED_ROWS = 600
# Lines of the texts that share a pass, padding included.
BATCH_LINES = 50_000


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, with its neighbours' beside its own, and the lines' lengths in bytes."""
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    own, seen = np.zeros((len(lines) + 2, MEASURES)), set()
    if not lines:
        return np.zeros((0, FEATURES)), np.zeros(0)
    sizes = np.array([len(x) for x in lines], float)
    for k, signs in enumerate(CLASSES):
        own[1:-1, k] = [len(x) - len(x.translate(None, signs)) for x in lines]
    own[1:-1] /= sizes[:, None]
    for k, line in enumerate(lines, 1):
        words = line.split()
        own[k, -5:] = (
            1,  # tells a neighbour from the edge of the text
            np.log(len(line)) / 5,
            len(set(words)) / len(words) if len(words) > 3 else 1,
            line in seen,
            min(len(line) / len(words), 40) / 10,
        )
        seen.add(line)
    return np.hstack([np.ones((len(lines), 1)), own[1:-1], own[:-2], own[2:]]), sizes


@dataclass
class LineField:
    """Weights of the features for a good line, and of the transitions between bad (0) and good (1) lines."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, votes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good per (text, line), and the expected transitions of each text's batch.

        ``votes`` has one row per text, padded to the longest.
        """
        n, steps = votes.shape
        odds = np.exp(np.stack([-votes / 2, votes / 2], axis=2).clip(-30, 30))
        moves = np.exp(self.moves)
        real = np.arange(steps)[None, :] < lengths[:, None]
        ahead, behind = np.empty((n, steps, 2)), np.ones((n, steps, 2))
        ahead[:, 0] = odds[:, 0] / odds[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            ahead[:, t] = ahead[:, t - 1] @ moves * odds[:, t]
            ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            back = (behind[:, t + 1] * odds[:, t + 1]) @ moves.T
            behind[:, t] = np.where(real[:, t + 1, None], back / back.sum(1, keepdims=True), 1.0)
        both = ahead * behind
        good = both[:, :, 1] / both.sum(2)
        pairs = ahead[:, :-1, :, None] * moves * (odds * behind)[:, 1:, None, :]
        pairs /= np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)
        return np.where(real, good, 0.0), (pairs * real[:, 1:, None, None]).sum((0, 1))

    def batched(self, features: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Texts of like length together: their places, lengths, marginals and expected transitions."""
        lengths = np.array([len(x) for x in features], int)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            # As many texts as fit when padded to the longest of them; one at least.
            cells = lengths[order[:128]] * np.arange(1, len(order[:128]) + 1)
            part, order = np.split(order, [max(int((cells <= BATCH_LINES).sum()), 1)])
            if len(part):
                votes = np.zeros((len(part), lengths[part[-1]]))
                for row, k in enumerate(part):
                    votes[row, : lengths[k]] = features[k] @ self.weights
                yield part, lengths[part], *self.marginals(votes, lengths[part])

    def qualities(self, texts: pd.Series, empty: float) -> np.ndarray:
        """Length-weighted share of good lines in each text; ``empty`` for texts without a word."""
        out = np.full(len(texts), empty)
        for at in range(0, len(texts), 512):
            features, sizes = zip(*map(line_features, texts.iloc[at : at + 512]), strict=True)
            for part, lengths, good, _ in self.batched(list(features)):
                for row, k in enumerate(part):
                    out[at + k] = good[row, : lengths[row]] @ sizes[k] / sizes[k].sum()
        return out


def fit_line_field(texts: list[str | None], labels: np.ndarray, rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> LineField:
    """Maximum-likelihood field where every line of a text has the text's label, by gradient steps with momentum."""
    features = [line_features(t)[0] for t in texts]
    total = max(sum(map(len, features)), 1)
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    # Each text counts the same, however long, so that long ones don't drown the others.
    state = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        slope, moved = -ridge * field.weights, -ridge * field.moves
        for part, lengths, good, expected in field.batched(features):
            for row, k in enumerate(part):
                slope = slope + (labels[k] - good[row, : lengths[row]]) @ features[k] / (len(features[k]) * len(features))
            stays = np.bincount(labels[part].astype(int), lengths - 1.0, 2)
            moved = moved + (np.diag(stays) - expected) / total
        for value, change, mean, power in ((field.weights, slope, *state[:2]), (field.moves, moved, *state[2:])):
            mean += 0.1 * (change - mean)
            power += 0.01 * (change**2 - power)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        np.clip(field.moves, -2, 2, out=field.moves)
    return field


def learn_quality(
    labelled: DataFrame,
    label: str = "quality",
    text: str = "text",
    row_id: str = "doc_id",
    rows_per_label: int = LABELLED_ROWS,
    sizes: dict[int, int] | None = None,
) -> tuple[LineField, float]:
    """A field from labelled texts (1 good, 0 bad, null left out), and the share of good ones.

    The fit uses about ``rows_per_label`` texts of each label, drawn by a hash
    of their id; that bound is all that reaches the driver. ``sizes`` counts all
    labels if ``labelled`` is already such a draw. Without labels of
    both kinds every line is as likely good as bad.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("label"), F.col(text).alias("text"), F.xxhash64(F.col(row_id).cast("string")).alias("draw")
    )
    sizes = sizes or {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2))), 0.5
    share = F.when(F.col("label") == 1, rows_per_label / sizes[1]).otherwise(rows_per_label / sizes[0])
    drawn = rows.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).orderBy("draw", "text", "label").collect()
    field = fit_line_field([r["text"] for r in drawn], np.array([r["label"] for r in drawn], float))
    return field, sizes[1] / (sizes[0] + sizes[1])


def quality_of(text: Column, field: LineField, empty: float) -> Column:
    """Quality of a text from 0 to 1; null, empty and blank texts get ``empty``.

    Whole texts are read, however many lines they have. Texts that repeat
    agree; an empty table gives an empty result, and other columns play no part.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.qualities(texts, empty))

    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of them, marked ``held_out``, taught the field nothing."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality").where(crc_fold(F.col("doc_id"), 5) != 0)
    drawn, sizes = drawn_labels(labels, "quality", "doc_id", LABELLED_ROWS)
    field, empty = learn_quality(docs.join(F.broadcast(drawn), "doc_id"), rows_per_label=LABELLED_ROWS, sizes=sizes)
    scored = docs.select("doc_id", (crc_fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality_of(F.col("text"), field, empty).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
