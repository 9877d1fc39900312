"""How text filters interact: what each removes, alone and behind the others.

One pass of a byte transducer over the texts reports where words begin and stop and
which bytes are capitals, characters or symbols.  Its table gives, for the state
before a byte and the byte itself, what to report.  The state after a byte depends on
that byte only, so a whole batch passes through the table at once.  The words go into
a hash table that compares bytes before it calls two words equal.

The counts per document are small.  They are stored once and summed by which filters
a document fails, so every order of the filters is evaluated on a few rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.config import work_dir
from millrace.llm.words import in_slices, mix, text_buffer

#: What the transducer reports about a byte.
BEGINS, STOPS, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8, 16

#: Bytes of a word that are hashed and compared eight at a time; longer words are handled whole.
SHORT_WORD = 64


def transducer(symbols: str) -> tuple[np.ndarray, np.ndarray]:
    """Per byte the state after it (1 in a word, 0 outside), and per state and byte the report."""
    after = np.ones(256, dtype=np.uint16)
    after[[0x20, *range(0x09, 0x0E)]] = 0
    report = np.zeros((2, 256), dtype=np.uint8)
    report[0, after == 1] |= BEGINS
    report[1, after == 0] |= STOPS
    report[:, ord("A") : ord("Z") + 1] |= CAPITAL
    report[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= CHARACTER
    report[:, list(symbols.encode("ascii"))] |= SYMBOL
    return after, report.reshape(-1)


class Spans:
    """Words of several texts as places in one buffer, with a hash for each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray):
        data = np.append(data, np.zeros(8, np.uint8))
        self.eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from any place
        self.data, self.starts, self.lengths, self.texts = data, starts, ends - starts, texts
        self.hashes = mix(texts.astype(np.uint64) << np.uint64(32) ^ self.lengths.astype(np.uint64))
        some, place = np.arange(len(starts)), 0
        while place < SHORT_WORD and len(some := some[self.lengths[some] > place]):
            self.hashes[some] = mix(self.hashes[some] ^ self._part(some, place))
            place += 8
        for i in np.flatnonzero(self.lengths > SHORT_WORD).tolist():
            self.hashes[i] ^= np.uint64(hash(self._whole(i)) & 0xFFFFFFFFFFFFFFFF)

    def _part(self, some: np.ndarray, place: int) -> np.ndarray:
        """Eight bytes of each word from a place on, zero behind the word's end."""
        beyond = np.maximum(8 - (self.lengths[some] - place), 0).astype(np.uint64) << np.uint64(3)
        return (self.eight[self.starts[some] + place] << beyond) >> beyond

    def _whole(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.starts[i] + self.lengths[i]].tobytes()

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each word is the same as another of the same text, byte by byte."""
        same = (some == others) | (self.hashes[some] == self.hashes[others])
        same &= (self.texts[some] == self.texts[others]) & (self.lengths[some] == self.lengths[others])
        at, place = np.flatnonzero(same & (some != others)), 0
        while place < SHORT_WORD and len(at := at[self.lengths[some[at]] > place]):
            alike = self._part(some[at], place) == self._part(others[at], place)
            same[at[~alike]] = False
            at = at[alike]
            place += 8
        for i in at[self.lengths[some[at]] > SHORT_WORD].tolist():
            same[i] = self._whole(some[i]) == self._whole(others[i])
        return same


def first_uses(words: Spans) -> np.ndarray:
    """One place of each distinct word of each text, found by inserting all words into a hash table."""
    size = 1 << max(4, int(2 * len(words.starts)).bit_length())
    table, slots = np.full(size, -1, dtype=np.int64), (words.hashes & np.uint64(size - 1)).astype(np.int64)
    open_, kept = np.arange(len(words.starts)), []
    while len(open_):
        slot = slots[open_]
        free = table[slot] < 0
        table[slot[free]] = open_[free]
        held = table[slot]
        kept.append(open_[held == open_])
        open_ = open_[~words.equal(open_, held)]
        slots[open_] = (slots[open_] + 1) & (size - 1)  # taken by another word: try the next slot
    return np.concatenate(kept) if kept else open_


COUNTS = ["n_chars", "n_words", "n_distinct", "n_capitals", "n_symbols"]


def count_texts(texts: pa.Array, after: np.ndarray, report: np.ndarray) -> list[np.ndarray]:
    """``COUNTS`` of every text; NULL counts as empty."""
    nothing, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), end, nothing)  # closes the last word
    data, offsets = text_buffer(texts)
    state = np.zeros(len(data), dtype=np.uint16)
    state[1:] = after[data[:-1]]
    seen = report[(state << 8) + data]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    starts, ends = np.flatnonzero(seen & BEGINS), np.flatnonzero(seen & STOPS)
    n_words = per_text(starts)
    words = Spans(data, starts, ends, np.repeat(np.arange(len(texts)), n_words))
    n_distinct = np.bincount(words.texts[first_uses(words)], minlength=len(texts))
    n_chars = np.diff(offsets) - per_text(np.flatnonzero(~seen & CHARACTER)) - 1
    return [n_chars, n_words, n_distinct, *(per_text(np.flatnonzero(seen & x)) for x in (CAPITAL, SYMBOL))]


def measure_texts(docs: DataFrame, symbols: str = "#$%&*|") -> DataFrame:
    """All columns but ``text``, with ``COUNTS`` of the text and ``digest``, which only equal texts share.

    ``n_symbols`` counts the ASCII characters in ``symbols``.  A NULL text counts as
    empty.  Columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS, "digest")
    kept, (after, report) = [x for x in docs.schema.fields if x.name != "text"], transducer(symbols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                texts = part.column("text")
                digests = [hashlib.sha256(x.as_buffer() or b"").digest() for x in texts]
                columns = [*map(pa.array, count_texts(texts, after, report)), pa.array(digests, pa.binary())]
                yield pa.record_batch([part.column(x.name) for x in kept] + columns, [*(x.name for x in kept), *COUNTS, "digest"])

    fields = StructType.fromDDL(", ".join(f"{x} long" for x in COUNTS) + ", digest binary").fields
    return docs.mapInArrow(run, StructType([StructField(x.name, x.dataType) for x in kept] + fields))


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: dict[str, str], repeats: str, part: str = "lang") -> DataFrame:
    """Apply filters to ``docs`` (``doc_id``, ``text`` and the column ``part``) in every order.

    ``conditions`` names filters and gives, in SQL on ``COUNTS``, when a text fails
    each.  ``repeats`` names one more filter, which a text fails if a document with a
    smaller id has the same one.  Orders are all n! ones, so n should stay below 8.

    One row per value of ``part`` (NULL: empty string), order and step.  Documents
    are ``kept`` after it, ``removed`` by it, ``redundant`` if they fail its filter but
    an earlier one removed them, and ``unique_fails`` if they fail that filter only.
    ``good_lost`` and ``toxic_lost`` count removed ones that ``labels`` (``doc_id``,
    ``quality``, ``toxic``) marks with 1.  ``shapley`` is what the filter removes in
    all orders together.

    Rows with a repeated id count each; rows with the smallest id of a text, and rows
    without an id, are no repeats.  An empty table gives no rows.
    """
    spark, names = docs.sparkSession, [*conditions, repeats]
    fails = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(conditions.values())), F.lit(0))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    measured = measure_texts(own).select("doc_id", "part", fails.alias("fails"), F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    store = work_dir(spark, "filter_audit")
    counted = measured.groupBy("doc_id", "part", "fails", "digest").agg(F.count("*").alias("n"))
    counted.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"]).write.parquet(store)

    # Documents with an id count as repeats first; then those with the smallest id of each text are moved.
    stored, kind = spark.read.parquet(store), ["part", "fails", "good", "toxic"]
    last = 1 << len(conditions)
    same = stored.where("doc_id IS NOT NULL").groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("rows"))
    first = same.groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).selectExpr("inline(rows)")
    moves = F.explode(F.array(F.struct(F.col("fails").alias("to"), F.col("n").alias("by")), F.struct((F.col("fails") + last).alias("to"), (-F.col("n")).alias("by"))))
    first = first.select("part", "good", "toxic", moves.alias("x")).selectExpr("part", "x.to AS fails", "good", "toxic", "x.by AS n")
    repeated = stored.withColumn("fails", F.col("fails") + F.when(F.col("doc_id").isNull(), 0).otherwise(last)).select(*kind, "n")
    tally = repeated.unionByName(first).groupBy(*kind).agg(F.sum("n").alias("n")).where("n != 0")

    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": 1 << names.index(name), "before": sum(1 << names.index(x) for x in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    each = tally.select("*", F.explode(steps).alias("s")).select(*kind, "n", "s.*")
    hit, passed = F.expr("fails & own != 0"), F.expr("fails & before = 0")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return each.groupBy("part", "filter_order", "step").agg(
        total(F.expr("fails & (own | before) = 0")).alias("kept"),
        total(hit & passed).alias("removed"),
        total(hit & ~passed).alias("redundant"),
        total(F.expr("fails = own")).alias("unique_fails"),
        total(hit & passed & F.col("good")).alias("good_lost"),
        total(hit & passed & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal number of orders.
        F.sum(F.when(hit, F.col("n") * F.expr(f"{factorial(len(names))} div bit_count(fails)")).otherwise(0)).alias("shapley"),
    )
