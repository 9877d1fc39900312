"""Quality scores learned from pairs of texts, one better than the other.

A text is described by how it is written, not by what it says: shares of kinds of
characters and words, lengths, and repetition.  By the Bradley-Terry model the better
text of a pair wins with the logistic function of the difference of both scores, which
are weighted sums of these features.  The weights are fitted to the differences, in every
share of the labelled texts on its own, and the model is the mean over all shares.

The decision threshold is the quantile of the scores below which as many texts fall
as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.llm.words import hash_words, in_slices, text_buffer

#: Labelled texts that one task learns from; all are dealt into shares of about this size.
SHARE = 40_000

#: Pairs of a good and a bad text to learn from in a share, at least.
PAIRS = 100_000

#: Kinds of characters whose shares are features, as sets of ASCII characters; the last one is all other bytes.
KINDS = [
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\t\n\v\f\r",
    ".,;:?'\"-()",
    "!",
    "#$%&*+/<=>@[\\]^_`{|}~",
]

_KIND = np.full(256, len(KINDS), dtype=np.int64)
for _number, _characters in enumerate(KINDS):
    _KIND[list(_characters.encode())] = _number


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for every text; NULL and texts without words are described like each other."""
    data, offsets = text_buffer(texts)
    words = hash_words(texts, fold_case=True)
    count, kind = len(texts), _KIND[data]

    def per_text(marked: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[first])

    n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(words.first), 1)
    shares = [per_text(kind == x, offsets) / n_bytes for x in range(len(KINDS) + 1)]

    text, lengths = np.repeat(np.arange(count), np.diff(words.first)), words.ends - words.starts
    inner = np.append(0, np.cumsum((kind == 1) | (kind >= 6) & (kind < len(KINDS))))  # capitals and marks that are rare in prose
    odd, lower = inner[words.ends] - inner[words.starts], np.append(0, np.cumsum(kind == 0))
    repeated = np.zeros(len(text), dtype=bool)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    begins = np.flatnonzero(new)
    uses = np.diff(np.append(begins, len(order)))
    most = np.zeros(count)
    np.maximum.at(most, text[order][begins], uses)
    marks = [odd > 0, odd > 1, (odd > 1) & (lower[words.ends] == lower[words.starts]), repeated, lengths <= 3, lengths >= 12, new]
    shares += [per_text(x, words.first) / n_words for x in marks] + [most / n_words]
    shares = np.stack(shares, axis=1)
    sizes = np.stack([n_words, per_text(lengths, words.first) / n_words, n_words / (1 + shares[:, 4] * n_bytes)], axis=1)
    # A small share can matter as much as a large one: take both the share and its order of magnitude.
    return np.concatenate([shares, np.log(shares + 0.003), np.log(sizes + 0.1)], axis=1)


@dataclass
class Ranking:
    """Weights of the standardised features, and the score at the decision threshold."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    level: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (np.clip((rows - self.middle) / self.spread, -5, 5) * self.weights).sum(axis=1)  # the same whatever rows are beside

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1, ``level`` at the threshold."""
        shifted = self.raw(rows) - self.threshold + np.log(self.level / (1 - self.level))
        return np.round(1 / (1 + np.exp(-np.clip(shifted, -30, 30))), 12)  # the last digits of logarithms vary with a row's place


def fit(rows: np.ndarray, good: np.ndarray, bad_share: float, level: float = 0.5) -> Ranking:
    """Learn from feature rows and whether each text is good.

    ``bad_share`` of all labelled texts are bad; where both classes were fetched in
    other proportions, the quantile is taken in these.  ``level`` is the score that a
    text at the threshold gets.  With one class only, all texts get a score on its side.
    """
    middle, spread = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(rows.shape[1]), np.ones(rows.shape[1]))
    model = Ranking(middle, spread, np.zeros(rows.shape[1]), 0.0, level)
    if not good.any() or good.all():
        model.threshold = -5.0 if good.any() else 5.0
        return model
    random, scaled = np.random.default_rng(0), np.clip((rows - middle) / spread, -5, 5)
    count = max(PAIRS, good.sum(), (~good).sum())  # every text is in a pair
    better, worse = (random.permutation(np.resize(np.flatnonzero(x), count)) for x in (good, ~good))
    ahead = scaled[better] - scaled[worse]
    for _ in range(25):  # Newton's method on the logistic loss of the differences, with a small penalty on the weights
        lost = 1 / (1 + np.exp(np.clip(ahead @ model.weights, -30, 30)))
        slope = ahead.T @ lost / count - 1e-3 * model.weights
        curve = (ahead * (lost * (1 - lost))[:, None]).T @ ahead / count + 1e-3 * np.eye(len(model.weights))
        step = np.linalg.solve(curve, slope)
        model.weights += step * min(1, 2 / np.abs(step).max())
    raw = model.raw(rows)
    order = np.argsort(raw)
    weight = np.where(good, (1 - bad_share) / good.sum(), bad_share / (~good).sum())[order]
    above = int(np.clip(np.searchsorted(np.cumsum(weight), bad_share + 1e-9), 1, len(raw) - 1))
    model.threshold = float(raw[order[above - 1 : above + 1]].mean())
    return model


def _described(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                yield pa.record_batch([part.column("doc_id"), pa.array(list(features(part.column("text"))))], ["doc_id", "features"])

    return texts.mapInArrow(run, "doc_id long, features array<double>")


def _fit_share(bad_share: float, level: float):
    """The numbers of the model that fits one share, and whether the share has both classes."""

    def run(table: pa.Table) -> pa.Table:
        good = table["good"].to_numpy().astype(bool)
        rows = table["features"].combine_chunks().flatten().to_numpy().reshape(len(good), -1)
        order = np.lexsort(rows.T)  # the same model whatever order the rows arrive in
        model = fit(rows[order], good[order], bad_share, level)
        numbers = np.concatenate([model.middle, model.spread, model.weights, [model.threshold]])
        return pa.table({"both": [bool(good.any() and not good.all())], "numbers": [numbers]})

    return run


def train_from_tables(docs: DataFrame, labels: DataFrame, level: float = 0.5) -> Ranking:
    """Train on documents with a row in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    All of them are used.  Texts are described where they are, so that only features are
    shuffled: to their labels, and into shares by a hash of their id.  Shares are fitted
    one by one; only the mean model reaches the driver.  Shares with one class teach nothing
    about pairs and count only if no share has both.  Rows with a NULL are left out.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good")).distinct()
    counts = dict(labels.groupBy("good").count().collect())
    bad_share = min(max(counts.get(False, 0) / max(1, sum(counts.values())), 0.001), 0.999)
    shares = -(-sum(counts.values()) // SHARE) or 1
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = _described(texts).join(labels, F.col("doc_id") == F.col("labelled"))
    rows = rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share"), "good", "features")
    fitted = rows.groupBy("share").applyInArrow(_fit_share(bad_share, level), "both boolean, numbers array<double>")
    width = features(pa.array([""])).shape[1]
    means = {r[0]: np.array(r[1:]) for r in fitted.groupBy("both").agg(*(F.avg(F.col("numbers")[i]) for i in range(3 * width + 1))).collect()}
    if not means:
        return fit(np.zeros((0, width)), np.zeros(0, dtype=bool), bad_share, level)
    numbers = means.get(True, means.get(False))
    return Ranking(*np.split(numbers[:-1], 3), float(numbers[-1]), level)


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: higher for better texts.

    A NULL text is scored like an empty one.  A column ``score`` is replaced.
    """
    held, docs = docs.sparkSession.sparkContext.broadcast(model), docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                scores = held.value.scores(features(part.column("text")))
                yield pa.record_batch([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
