"""Toxicity scores from a small convolutional text classifier.

Every word is the sum of hashed embeddings of itself and of its first letters, so
that unseen endings still count.  Filters of several widths slide over the words
of a whole text; the largest response of each filter, wherever it occurs, goes
into a logistic output.  All labelled texts are dealt into shares.  A task trains
the network on each, always from the same first filters, and the model is the mean
over all shares.  Scoring runs in Spark on every text.

Thresholds for decisions are calibrated by language.  The language is no input of
the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from millrace.config import scratch_dir, short_lived_shuffles
from millrace.llm.words import PUNCTUATED, hash_starts, hash_words, in_slices

#: Labelled texts that one task learns from; all are dealt into shares of about this size.
SHARE = 3000
#: Numbers of the model that travel in one row.
BLOCK = 1 << 12

BUCKETS, SIZE, FILTERS = 1 << 17, 8, 8
WIDTHS = (1, 2, 3)
STARTS = (3, 4, 5)
PAD = max(WIDTHS) - 1  # empty words after each text: no filter reaches into the next one


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word, with ``PAD`` empty words after each text, and where each text begins."""
    words = hash_words(texts, fold_case=True, breaks=PUNCTUATED)
    hashes = [words.hashes, *(hash_starts(words, letters) for letters in STARTS)]
    first = words.first + PAD * np.arange(len(texts) + 1)
    rows = np.zeros((first[-1], len(hashes)), dtype=np.int32)
    at = np.arange(len(words.hashes)) + PAD * np.repeat(np.arange(len(texts)), np.diff(words.first))
    for column, values in enumerate(hashes):
        rows[at, column] = 1 + (values >> np.uint64(20)).astype(np.int64) % (BUCKETS - 1)  # bucket 0 is the empty word
    return rows, first


@dataclass
class Model:
    """Parameters of the network, and the decision threshold of each language."""

    words: np.ndarray
    filters: np.ndarray  # (width and place, embedding, filter)
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def respond(self, vectors: np.ndarray) -> np.ndarray:
        """Responses of all filters at every word."""
        out = np.empty((len(vectors), len(WIDTHS) * FILTERS), dtype=np.float32)
        place = 0
        for number, width in enumerate(WIDTHS):
            part = np.tile(self.bias[number], (len(vectors), 1))
            for ahead in range(width):
                part[: len(vectors) - ahead] += vectors[ahead:] @ self.filters[place]
                place += 1
            out[:, number * FILTERS : (number + 1) * FILTERS] = part
        return out

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        peaks = np.maximum.reduceat(self.respond(self.words[rows].sum(axis=1)), first[:-1])
        return np.maximum(peaks, 0) @ self.output + self.intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.logits(*_features(texts)).astype(float), -30, 30)))


def _start(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> Model:
    """A network whose first embedding component is each bucket's log odds in the labelled texts."""
    texts = np.zeros((2, BUCKETS))
    for label, begin, end in zip(labels, first[:-1], first[1:], strict=True):
        texts[int(label), np.unique(rows[begin:end])] += 1
    odds = [(texts[x] + 0.5) / ((labels == x).sum() + 1) for x in (1, 0)]
    words = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    words[:, 0] = np.log(odds[0] / odds[1]) * (texts.sum(axis=0) > 1)
    words[0] = 0
    filters = random.normal(0, 0.1, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32)
    filters[:, 0, :] = np.abs(filters[:, 0, :]) + 0.1
    bias = np.full((len(WIDTHS), FILTERS), -0.2, dtype=np.float32)
    return Model(words, filters, bias, np.full(len(WIDTHS) * FILTERS, 0.1, dtype=np.float32), -1.0)


def train(texts: pa.Array, labels: np.ndarray, languages: list[str | None], toxic_share: float, passes: int = 8) -> Model:
    """Fit the network to labelled texts and calibrate it.

    ``toxic_share`` is the share of toxic texts among all labelled ones, which
    sets the score's scale where the classes come in other proportions.
    With one class only, every text gets the score of that class.
    """
    random = np.random.default_rng(0)
    parts = [_features(texts[at : at + 100]) for at in range(0, max(len(texts), 1), 100)]  # keeps memory low
    rows = np.concatenate([x for x, _ in parts])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in parts])))
    model = _start(rows, first, labels, random)
    if len(set(labels.tolist())) < 2:
        model.output[:] = 0
        model.intercept = 5.0 if len(labels) and labels[0] else -5.0
        return model
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    squares = [np.full_like(x, 1e-3) for x in (model.words, model.filters, model.bias, model.output)]
    scale = 1e-3

    def descend(values: np.ndarray, total: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        total[at] += slope**2
        values[at] -= 0.05 * slope / np.sqrt(total[at])

    for _ in range(passes):
        order = random.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // 50)):
            peaks = np.zeros((len(some), len(WIDTHS) * FILTERS), dtype=np.float32)
            where = np.zeros(peaks.shape, dtype=np.int64)
            for i, text in enumerate(some):
                responses = model.respond(model.words[rows[first[text] : first[text + 1]]].sum(axis=1))
                where[i] = responses.argmax(axis=0)
                peaks[i] = responses[where[i], np.arange(peaks.shape[1])]
                where[i] += first[text]
            active = np.maximum(peaks, 0)
            wrong = (1 / (1 + np.exp(-np.clip(active @ model.output + model.intercept, -30, 30))) - labels[some]) * balance[some] / len(some)
            back = (wrong[:, None] * model.output * (peaks > 0)).astype(np.float32)
            filters, place, changed, slopes = np.zeros_like(model.filters), 0, [], []
            for number, width in enumerate(WIDTHS):
                own = slice(number * FILTERS, (number + 1) * FILTERS)
                for ahead in range(width):
                    at = np.minimum(where[:, own] + ahead, len(rows) - 1)
                    filters[place] = np.einsum("tfe,tf->ef", model.words[rows[at]].sum(axis=2), back[:, own])
                    slope = back[:, own, None] * model.filters[place].T[None]
                    changed.append(rows[at].reshape(-1))
                    slopes.append(np.repeat(slope.reshape(-1, SIZE), rows.shape[1], axis=0))
                    place += 1
            buckets, which = np.unique(np.concatenate(changed), return_inverse=True)
            total = np.zeros((len(buckets), SIZE), dtype=np.float32)
            np.add.at(total, which, np.concatenate(slopes))
            total[buckets == 0] = 0
            descend(model.words, squares[0], total, buckets)
            descend(model.filters, squares[1], filters)
            descend(model.bias, squares[2], back.sum(axis=0).reshape(model.bias.shape))
            descend(model.output, squares[3], (wrong[:, None] * active).sum(axis=0).astype(np.float32))
            scale += wrong.sum() ** 2
            model.intercept -= 0.05 * wrong.sum() / np.sqrt(scale)
    model.intercept += np.log(toxic_share / (1 - toxic_share)) / 2  # half way: the classes overlap little
    scores = np.concatenate([1 / (1 + np.exp(-model.logits(*x))) for x in parts])
    model.thresholds = _calibrate(scores, labels, languages)
    return model


def _calibrate(scores: np.ndarray, labels: np.ndarray, languages: list[str | None], counts: np.ndarray | None = None) -> dict[str | None, float]:
    """Per language the threshold with the fewest errors, the nearest to 0.5 of equals; 0.5 where a class has under 20 texts.

    ``counts`` has the number of texts that each score stands for, if not one.
    """
    found, counts = {}, np.ones(len(scores)) if counts is None else counts
    spoken = np.array([x or "" for x in languages])
    for language in set(languages):
        own = spoken == (language or "")
        toxic, clean = (np.where(own & (labels == x), counts, 0) for x in (1, 0))
        if min(toxic.sum(), clean.sum()) >= 20:
            tried = np.linspace(0.2, 0.8, 61)
            errors = np.array([toxic[scores < x].sum() / toxic.sum() + clean[scores >= x].sum() / clean.sum() for x in tried])
            found[language] = float(min(zip(errors.round(4), np.abs(tried - 0.5).round(4), tried, strict=True))[2])
    return found


def _train_share(toxic_share: float):
    """The numbers of the network that one share gives, in blocks, and whether the share has both classes."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        labels = table["label"].to_numpy()
        model = train(table["text"].combine_chunks(), labels, table["lang"].to_pylist(), toxic_share)
        numbers = np.concatenate([x.reshape(-1) for x in (model.words, model.filters, model.bias, model.output)] + [[model.intercept]]).astype(np.float32)
        blocks = [numbers[at : at + BLOCK].tobytes() for at in range(0, len(numbers), BLOCK)]
        return pa.table({"both": [len(set(labels.tolist())) > 1] * len(blocks), "block": pa.array(range(len(blocks)), pa.int32()), "numbers": pa.array(blocks, pa.binary())})

    return run


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each block."""
    totals: dict[tuple[bool, int], np.ndarray] = {}
    for batch in batches:
        for both, block, numbers in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            totals[both, block] = totals.get((both, block), 0) + np.append(np.frombuffer(numbers, np.float32).astype(float), 1)
    means = [(x[:-1] / x[-1]).astype(np.float32).tobytes() for x in totals.values()]
    yield pa.record_batch([pa.array([x[0] for x in totals], pa.bool_()), pa.array([x[1] for x in totals], pa.int32()), pa.array(means, pa.binary())], ["both", "block", "numbers"])


def train_from_tables(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on all documents with a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labelled texts are stored once, for training and for the thresholds, so that documents
    are shuffled once.  They are dealt into shares by a hash of their id; only the mean
    network and counts of scores reach the driver.  Shares with one class count only if no share has both.
    Rows with a NULL are left out.  Of ``docs`` only ``doc_id``, ``text`` and ``lang``
    are read, whatever other columns are called.
    """
    docs = docs.select("doc_id", "text", "lang")
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("label")).distinct()
    counts = dict(labels.groupBy("label").count().collect())
    toxic_share = min(max(counts.get(1, 0) / max(1, sum(counts.values())), 0.01), 0.99)
    shares = -(-sum(counts.values()) // SHARE) or 1
    # Labels grow with the corpus, so they are never sent to all tasks, whatever their number.
    found = docs.where("text IS NOT NULL").join(labels.hint("shuffle_hash"), F.col("doc_id") == F.col("labelled")).drop("labelled")
    spark = docs.sparkSession
    with short_lived_shuffles(spark), scratch_dir(spark, "labelled_texts") as store:
        found.write.option("compression", "zstd").parquet(store)
        return _fit(spark.read.schema(found.schema).parquet(store), shares, toxic_share)


def _fit(found: DataFrame, shares: int, toxic_share: float) -> Model:
    """The mean network of all shares of the labelled texts ``found``, with thresholds."""
    dealt = found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(shares)))
    kind = "both boolean, block int, numbers binary"
    rows = dealt.groupBy("share").applyInArrow(_train_share(toxic_share), kind).repartition("both", "block").mapInArrow(_mean, kind).collect()
    model = train(pa.array([], pa.string()), np.array([]), [], toxic_share)
    if not rows:
        return model
    best = max(x.both for x in rows)
    numbers = np.concatenate([np.frombuffer(x.numbers, np.float32) for x in sorted(rows, key=lambda x: x.block) if x.both == best])
    parts = [model.words, model.filters, model.bias, model.output]
    cut = np.split(numbers, np.cumsum([x.size for x in parts]))
    model = Model(*(x.reshape(y.shape) for x, y in zip(cut, parts, strict=False)), float(cut[-1][0]))
    scored = score_toxicity(found, model).groupBy("lang", "label", F.floor(F.col("score") * 100).alias("percent")).count().toPandas()
    languages = [x if isinstance(x, str) else None for x in scored["lang"]]
    model.thresholds = _calibrate((scored["percent"].to_numpy() + 0.5) / 100, scored["label"].to_numpy(), languages, scored["count"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``, whether it reaches the threshold of the text's language.

    A NULL text is scored like an empty one; languages without a threshold of
    their own, and NULL, have 0.5.  Columns of these two names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = held.value.thresholds
        for batch in batches:
            for part in in_slices(batch, "text", 1 << 20):
                scores = held.value.scores(part.column("text"))
                reached = scores >= np.array([limits.get(x, 0.5) for x in part.column("lang").to_pylist()])
                yield pa.record_batch([*part.columns, pa.array(scores), pa.array(reached)], [*part.schema.names, "score", "toxic"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType()), StructField("toxic", BooleanType())])
    return docs.mapInArrow(run, schema)
