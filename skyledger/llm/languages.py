"""Language identification by unigram piece models summed over all segmentations.

Each language has one probability for every piece of a fixed public
vocabulary. A word's probability in a language is the sum over all ways to cut
it into pieces, which a forward pass over its characters computes. The piece
probabilities are learned by expectation maximisation from labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.text import crc_fold, table

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
# Longer runs of letters are scored in stretches of this many characters, each going on where the last one ended.
WORD_LETTERS = 32
VOCABULARY_FILE = "piece_bpe_32k.model"
START = "▁"


def vocabulary(path: str) -> list[str]:
    """The pieces of letters in a SentencePiece model, in lower case; those that start a word keep its mark."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p.removeprefix(START)))


def word_counts(text: str) -> dict[str, int]:
    """Marked words of a text, in lower case, with how often each occurs."""
    return {START + w: n for w, n in Counter(LETTERS.findall(text.lower())).items()}


class Lattice:
    """All pieces that fit into given words, by end and length, for the forward and backward passes.

    Pieces are found by a rolling hash of every stretch of characters. A
    character that is no piece itself is taken by a last, unknown piece.
    """

    BASE, MIX, TABLE_BITS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), 20

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        self.size = len(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            for code in map(ord, piece):
                hashes[k : k + 1] = hashes[k : k + 1] * self.BASE + np.uint64(code)
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]
        self.taken = np.zeros(1 << self.TABLE_BITS, bool)
        self.taken[self.slot(hashes)] = True

    def slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * self.MIX) >> np.uint64(64 - self.TABLE_BITS)

    def spots(self, words: list[str]) -> np.ndarray:
        """Piece at (word, end, length - 1), or -1; the unknown piece is numbered after all others."""
        width = max(map(len, words))
        codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
        found = np.full((len(words), width + 1, self.longest), -1, np.int32)
        hashes = np.zeros((len(words), width + 1), np.uint64)
        for size in range(1, min(width, self.longest) + 1):
            hashes = hashes[:, :-1] * self.BASE + codes[:, size - 1 :]
            word, end = np.nonzero(self.taken[self.slot(hashes)])
            likely = hashes[word, end]
            at = np.minimum(np.searchsorted(self.hashes, likely), self.size - 1)
            same = self.hashes[at] == likely
            found[word[same], end[same] + size, size - 1] = self.order[at[same]]
        single = found[:, 1:, 0]
        single[single < 0] = self.size
        return found

    @staticmethod
    def forward(found: np.ndarray, odds: np.ndarray, begun: np.ndarray | None = None) -> np.ndarray:
        """Summed probability of the first characters of each word: (word, end, language).

        ``begun`` has the sums of the first ends, if they are known.
        """
        total = np.zeros((*found.shape[:2], odds.shape[1]))
        first = 1 if begun is None else begun.shape[1]
        total[:, :first] = 1 if begun is None else begun
        some = (found >= 0).any(0)
        for end in range(first, found.shape[1]):
            for size in np.flatnonzero(some[end, : min(end, found.shape[2])]) + 1:
                total[:, end] += total[:, end - size] * odds[found[:, end, size - 1]]
        return total


def run_scores(words: list[str], lattice: Lattice, odds: np.ndarray) -> np.ndarray:
    """Log probability of long runs of letters in each language.

    Stretches overlap by the longest piece, so no piece is lost between them;
    the sums are scaled after each, so they don't vanish however long a run is.
    """
    lengths = np.array([len(w) for w in words])
    out, scale = np.empty((len(words), odds.shape[1])), np.zeros((len(words), odds.shape[1]))
    recent = np.ones((len(words), 1, odds.shape[1]))
    for start in range(0, lengths.max(), WORD_LETTERS):
        on = np.flatnonzero(lengths > start)
        back = recent.shape[1] - 1
        found = lattice.spots([words[k][start - back : start + WORD_LETTERS] for k in on])
        total = lattice.forward(found, odds, recent[on])
        ended = lengths[on] <= start + WORD_LETTERS
        done = on[ended]
        out[done] = np.log(total[ended, lengths[done] - start + back]) + scale[done]
        kept = total[:, -min(total.shape[1], lattice.longest + 1) :]
        recent = np.ones((len(words), *kept.shape[1:]))
        recent[on[~ended]] = (kept / kept[:, -1:])[~ended]
        scale[on[~ended]] += np.log(kept[~ended, -1])
    return out


def word_scores(words: list[str], lattice: Lattice, odds: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language; ``odds`` ends with the unknown piece and a zero row."""
    out = np.empty((len(words), odds.shape[1]))
    order = sorted(range(len(words)), key=lambda k: len(words[k]))
    for at in range(0, len(order), 4096):  # words of like length share their passes
        part = order[at : at + 4096]
        short = [k for k in part if len(words[k]) <= WORD_LETTERS]
        if short:
            total = lattice.forward(lattice.spots([words[k] for k in short]), odds)
            out[short] = np.log(total[np.arange(len(short)), [len(words[k]) for k in short]])
        if long := part[len(short) :]:
            out[long] = run_scores([words[k] for k in long], lattice, odds)
    return out


def expected_pieces(words: list[str], counts: np.ndarray, lattice: Lattice, odds: np.ndarray) -> np.ndarray:
    """Expected uses of every piece over all segmentations of the counted words, for one language."""
    uses = np.zeros(len(odds))
    order = sorted(range(len(words)), key=lambda k: len(words[k]))
    for at in range(0, len(order), 4096):
        part = order[at : at + 4096]
        found, sizes = lattice.spots([words[k] for k in part]), np.array([len(words[k]) for k in part])
        ahead = lattice.forward(found, odds)[..., 0]
        behind = np.zeros_like(ahead)
        behind[np.arange(len(part)), sizes] = 1
        weight = counts[part] / ahead[np.arange(len(part)), sizes]
        for end in range(found.shape[1] - 1, 0, -1):
            for size in range(1, min(end, found.shape[2]) + 1):
                piece = found[:, end, size - 1]
                through = behind[:, end] * odds[piece, 0]
                np.add.at(uses, piece, weight * ahead[:, end - size] * through)
                behind[:, end - size] += through
    return uses


@dataclass
class LanguageModel:
    """Languages, the pieces of the vocabulary, and the log-free piece probabilities (piece, language)."""

    languages: list[str]
    lattice: Lattice
    odds: np.ndarray

    def predict(self, texts: pd.Series, known: KnownWords) -> pd.DataFrame:
        """Language and posterior of each text. ``known`` keeps the scores of words already met."""
        rows = []
        for at in range(0, len(texts), 256):  # new words are scored together, a few texts at a time
            counts = [word_counts(t) if t and LETTERS.search(t) else None for t in texts.iloc[at : at + 256]]
            known.learn({w: None for c in counts if c for w in c}, self)
            for c in counts:
                if c is None:
                    rows.append((UNKNOWN, 0.0))
                    continue
                total = np.fromiter(c.values(), float, len(c)) @ known.scores(c)
                share = np.exp(total - total.max())
                rows.append((self.languages[int(total.argmax())], float(1 / share.sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])


class KnownWords:
    """Scores of the words one task has met, up to a bound, as rows of one table."""

    def __init__(self, most: int = 500_000):
        self.most, self.places, self.table = most, {}, None

    def learn(self, words: dict, model: LanguageModel) -> None:
        """Scores those of ``words`` not met before; beyond the bound, all others are forgotten first."""
        new = [w for w in words if w not in self.places]
        if len(self.places) + len(new) > self.most:
            self.places, new = {}, list(words)
        if new:
            end = len(self.places) + len(new)
            if self.table is None or end > len(self.table):
                grown = np.empty((max(2 * end, 1 << 16), len(model.languages)))
                if self.places:
                    grown[: len(self.places)] = self.table[: len(self.places)]
                self.table = grown
            self.table[len(self.places) : end] = word_scores(new, model.lattice, model.odds)
            self.places.update(zip(new, range(len(self.places), end), strict=True))

    def scores(self, words: dict) -> np.ndarray:
        return self.table[np.fromiter(map(self.places.__getitem__, words), int, len(words))]


def learn_languages(
    labelled: DataFrame,
    vocabulary_path: str,
    lang: str = "lang",
    text: str = "text",
    row_id: str = "doc_id",
    words_per_language: int = 20_000,
    texts_per_language: int = 2_000,
    rounds: int = 3,
) -> LanguageModel | None:
    """Piece probabilities of every language of ``labelled``, or None if it has no labelled text.

    The fit uses about ``texts_per_language`` texts a language, chosen by a
    hash of their id, and their ``words_per_language`` most frequent words of
    up to 32 letters; these bounds keep what reaches the driver small at any
    input size.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(row_id).cast("string")).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(1.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, texts_per_language / n)).otherwise(share)
    words = (
        rows.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .where(F.length("word") < WORD_LETTERS)
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
        .where(F.col("place") <= words_per_language)
    )
    frequent: dict[str, Counter] = {name: Counter() for name in sizes}
    for r in words.collect():
        frequent[r["lang"]][START + r["word"].lower()] += r["count"]
    pieces = vocabulary(vocabulary_path)
    lattice = Lattice(pieces)
    names, columns = sorted(sizes), []
    for name in names:
        counts = frequent[name]
        odds = np.append(np.full(len(pieces) + 1, 1 / (len(pieces) + 1)), 0.0)[:, None]
        for _ in range(rounds if counts else 0):
            uses = expected_pieces(list(counts), np.fromiter(counts.values(), float, len(counts)), lattice, odds)
            uses[:-1] += 0.1  # every piece stays possible
            odds = (np.append(uses[:-1], 0.0) / uses[:-1].sum())[:, None]
        columns.append(odds[:, 0])
    return LanguageModel(names, lattice, np.stack(columns, axis=1))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the predicted ``lang`` and its posterior probability ``score``.

    Null texts, texts without a letter, and every text when there is no model
    are ``und`` with score 0. Whole texts are scored, however long. Of equally
    likely languages the first by name counts. Texts that repeat agree; an empty
    table gives an empty result, and other columns play no part.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = SparkSession.active().sparkContext.broadcast(model)  # vocabulary times languages, whatever the corpus

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = KnownWords()
        for texts in batches:
            yield shared.value.predict(texts, known)

    return predict(text)


def vocabulary_path() -> str:
    """The public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def learned_from(documents: DataFrame) -> LanguageModel | None:
    """A model of the languages of ``documents``, from two of three folds by id."""
    return learn_languages(documents.where(crc_fold(F.col("doc_id"), 3) != 1), vocabulary_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them, marked ``held_out``, taught the model nothing."""
    docs = table(spark, folder, "documents")
    found = docs.select(
        "doc_id", (crc_fold(F.col("doc_id"), 3) == 1).alias("held_out"), language_of(F.col("text"), learned_from(docs)).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
