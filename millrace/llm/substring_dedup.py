"""Removal of word passages that already occurred earlier in the corpus.

Every run of ``width`` consecutive words (a window) gets a Rabin-Karp hash, and
a word goes when it lies in a window whose words also start earlier: in a
document with a smaller id, or earlier in the same document.

Counting a row for each window would shuffle several times the corpus.  So the
count has two steps.  Equal windows hold equal short runs of words, and with
them the same smallest hash of a short run.  Consecutive windows mostly share
it, so one row stands for a stretch of windows; where that hash is unique in the
corpus, none of the stretch's windows can repeat.  Of the other stretches, equal
ones are represented by the earliest, and only the windows of those are counted
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config import work_dir
from millrace.llm.words import hash_words, in_slices, span_hashes, window_hashes

#: Words of the short runs whose smallest hash stands for a window.
SHORT_RUN = 6


def _stretches(width: int):
    """Per stretch of windows with one smallest short run: its hash, the first window and the number of windows."""
    inner = min(SHORT_RUN, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                words = hash_words(part.column("text"))
                least, _ = window_hashes(words, inner)
                where = np.arange(len(least))
                span, reach = width - inner + 1, 1
                while reach < span:  # the smallest short run, the leftmost of equals, over ever longer stretches
                    step = min(reach, span - reach)
                    left, right = least[: max(len(least) - step, 0)], least[step:]
                    lower = right < left
                    least, where = np.where(lower, right, left), np.where(lower, where[step:], where[: len(left)])
                    reach += step
                whole = window_hashes(words, width)[1][: len(least)]
                starts = np.flatnonzero(whole)
                if not len(starts):
                    continue
                doc = np.searchsorted(words.first, starts, side="right") - 1
                keys, held = least[starts], where[starts]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (held[1:] != held[:-1]) | (doc[1:] != doc[:-1])
                at = np.flatnonzero(new)
                windows = np.diff(np.append(at, len(starts)))
                yield pa.record_batch(
                    {
                        "key": pa.array(keys[at].view(np.int64)),
                        "doc_id": part.column("doc_id").take(pa.array(doc[at])),
                        "first": pa.array((starts[at] - words.first[doc[at]]).astype(np.int32)),
                        "windows": pa.array(windows.astype(np.int32)),
                        "content": pa.array(span_hashes(words, starts[at], windows + width - 1).view(np.int64)),
                    }
                )

    return run


def _expand(first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The start of every window of some stretches."""
    return np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())


def _hash_windows(width: int):
    """The hash and start of every window in the stretches of each text, once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                words = hash_words(part.column("text"))
                hashes, _ = window_hashes(words, width)
                spans = part.column("spans")
                first, windows = (spans.flatten().field(x).to_numpy() for x in ("first", "windows"))
                starts = _expand(first, windows)
                row = np.repeat(np.repeat(np.arange(len(part)), np.diff(spans.offsets.to_numpy())), windows)
                fits = starts + words.first[row] + width <= words.first[row + 1]  # not so for another text of the same id
                row, starts = row[fits], starts[fits]
                found = hashes[starts + words.first[row]]
                order = np.lexsort((starts, found, row))
                row, found, starts = row[order], found[order], starts[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                yield pa.record_batch(
                    {
                        "hash": pa.array(found[new].view(np.int64)),
                        "doc_id": part.column("doc_id").take(pa.array(row[new])),
                        "start": pa.array(starts[new].astype(np.int32)),
                    }
                )

    return run


def _cut(width: int):
    """Each text without the words that its repeated windows cover: all windows of its spans but the original ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                totals, removed, kept = [], [], []
                for text, spans, originals in zip(*(part.column(x) for x in ("text", "spans", "originals")), strict=True):
                    words = (text.as_py() or "").encode().split()
                    totals.append(len(words))
                    if spans.is_valid:
                        later = _expand(*(spans.values.field(x).to_numpy() for x in ("first", "windows")))
                        if originals.is_valid:
                            later = np.setdiff1d(later, originals.values.to_numpy())
                        later = np.unique(later[later + width <= len(words)])
                        edges = np.zeros(len(words) + 1, dtype=np.int32)
                        edges[later] += 1
                        edges[later + width] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_words": pa.array(totals, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "text": pa.array(kept, pa.string()),
                    }
                )

    return run


def _by_document(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the kept words as ``text``, joined by one space.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A NULL text counts as empty and comes back empty.  Texts shorter than
    ``width`` words keep all of them.  Rows with a repeated or NULL ``doc_id``
    are kept as rows.  A NULL id takes part in no comparison.  Different texts
    under one id lose what is repeated at the same place of either.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = docs.mapInArrow(_stretches(width), "key long, doc_id long, first int, windows int, content long")
    repeated = stretches.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    store = work_dir(docs.sparkSession, "substring_dedup")
    stretches.join(repeated, "key").select("doc_id", "first", "windows", "content").write.parquet(store)
    suspects = docs.sparkSession.read.parquet(store)
    earliest = suspects.groupBy("content").agg(F.min(F.struct("doc_id", "first", "windows")).alias("at")).select("at.*")
    known = docs.where("doc_id IS NOT NULL")  # the same rows in both joins, so that texts are shuffled once
    windows = known.join(_by_document(earliest), "doc_id").mapInArrow(_hash_windows(width), "hash long, doc_id long, start int")
    originals = (
        windows.groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("originals"))
    )
    placed = known.join(_by_document(suspects), "doc_id", "left").join(originals, "doc_id", "left")
    return (
        placed.select("doc_id", "text", "spans", "originals")
        .unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
        .mapInArrow(_cut(width), "doc_id long, n_words long, n_removed long, text string")
    )
