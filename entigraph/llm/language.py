"""Language identification by unigrams over a fixed piece vocabulary, summed over all segmentations.

Every language has a probability for each piece of a public vocabulary.  The probability of a
word is the sum over all ways to cut it into pieces, found by the forward algorithm; a text's
is the product over its words.  Each distinct word of a task is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pieces import MARKER, Pieces, lattice, load_pieces
from .sampling import bounded_sample
from .tokenization import KEPT_UNITS, default_model, segment, slices

UNDETERMINED = "und"
#: Characters of text worked on at once, and of new words scored at once; a portion's lattice takes about 300 bytes a character.
AT_ONCE, PORTION = 500_000, 100_000


def letters_of(word: str) -> bytes:
    """The word's letters after a marker, as the pieces have them; empty without letters."""
    kept = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return MARKER + kept.encode() if kept else b""


@dataclass
class Model:
    """``log_probs``: a row for each piece and one more for characters without a piece; a column a language."""

    pieces: Pieces
    languages: list[str]
    log_probs: np.ndarray


def fit(docs: DataFrame, model_file: str | None = None, most: int = 5_000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn piece probabilities from about ``most`` documents a language; rows without text or language don't count.

    Pieces are counted in the best segmentation under the vocabulary's own scores, and each
    gets half a count more.
    """
    pieces = load_pieces(model_file or default_model())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                words: dict[str, dict[bytes, int]] = {}
                for text, lang in zip(texts[a:b], langs[a:b], strict=True):
                    own = words.setdefault(lang, {})
                    for w in text.lower().split():
                        own[w] = own.get(w, 0) + 1
                for lang, own in words.items():
                    ids, sizes = segment(pieces, [letters_of(w) for w in own])
                    times = np.repeat(np.fromiter(own.values(), np.int64, len(own)), sizes)
                    total = np.bincount(ids, weights=times, minlength=len(pieces.scores))
                    seen = np.flatnonzero(total)
                    yield pa.record_batch([pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], names=["lang", "piece", "n"])

    counted = bounded_sample(rows, "id", most, "lang").select("text", "lang").mapInArrow(count, "lang string, piece long, n double")
    found = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    totals = np.full((len(pieces.scores) + 1, len(languages)), 0.5)
    np.add.at(totals, (found["piece"].to_numpy(np.int64), np.searchsorted(languages, found["lang"]) if languages else []), found["n"])
    return Model(pieces, languages, np.log(totals / totals.sum(axis=0)))


def word_scores(model: Model, words: list[bytes]) -> np.ndarray:
    """Log probability of every word in every language, summed over all segmentations."""
    g = lattice(model.pieces, words)
    gain = model.log_probs[g.piece]
    total = np.full((len(g.data), len(model.languages)), -np.inf)
    total[g.first] = 0.0
    for a, b in zip(g.steps[:-1], g.steps[1:], strict=True):
        to = g.start[a:b] + g.length[a:b]
        total[to] = np.logaddexp(total[to], total[g.start[a:b]] + gain[a:b])
    return total[g.last]


class Scorer:
    """Predicts languages of texts, keeping the scores of words seen before."""

    def __init__(self, model: Model):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the learned ones."""
        if len(self.known) > KEPT_UNITS:
            self._forget()
        words, ends = [], [0]
        for text in texts:
            words += (text or "").lower().split()
            ends.append(len(words))
        fresh = list(set(words).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            new = [self.scores]
            for a, b in slices(fresh, PORTION):
                letters = [letters_of(w) for w in fresh[a:b]]
                new.append(np.column_stack([word_scores(self.model, letters), [bool(x) for x in letters]]))
            self.scores = np.concatenate(new)
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sums = np.zeros((len(texts), self.scores.shape[1]))
        some = np.flatnonzero(np.diff(ends))
        if len(some):
            sums[some] = np.add.reduceat(self.scores[which], np.array(ends)[some])
        has_letters, sums = sums[:, -1] > 0, sums[:, :-1]
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = sums.argmax(axis=1)
        odds = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has_letters, strict=True)]
        return names, np.where(has_letters, odds, 0.0)


def predict(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` besides the text in ``row``, the text, ``lang_pred`` and ``lang_score``.

    A null text or one without any letter is undetermined (``und``) with score 0, as is every text
    if nothing was learned.  Equal texts get equal results.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, AT_ONCE):
                names, odds = scorer.predict(texts[a:b])
                own = batch.slice(a, b - a)
                yield pa.record_batch([*own.columns, pa.array(names, pa.string()), pa.array(odds)], names=schema.names)

    return rows.mapInArrow(score, schema)


def with_background(model: Model) -> Model:
    """The model with one more language, ``und``, in which all pieces are equally likely.

    It explains a text better than languages that the text is not written in.  Characters without a
    piece never speak for it, so a learned language whose script has few pieces keeps its texts.
    """
    usable = np.isfinite(model.pieces.scores)
    even = np.full(len(usable) + 1, -np.log(usable.sum()))
    even[-1] = model.log_probs[-1].min(initial=even[-1])
    return Model(model.pieces, [*model.languages, UNDETERMINED], np.column_stack([model.log_probs, even]))


def drop_unidentified(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are in a learned language with a probability of at least ``least``.

    Texts that no learned language explains better than evenly drawn pieces go.  A language very
    close to a learned one can still pass for it.  If nothing was learned, because no row names its
    language, all rows stay.
    """
    if not model.languages:
        return docs
    found = predict(docs, with_background(model), text_col).where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= least))
    return found.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
