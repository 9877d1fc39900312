"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of integer weights.  The candidates of a block are turned
into postings: for each component (term) the candidates that have it and their
weights.  A query walks its own terms, and each scatters its weighted postings
into a dense array with one score for each candidate.  The best k of the block are
found by partition selection, and the blocks' winners are merged by Spark.

Every block of queries meets every block of candidates once, so the work is that
of an exhaustive search; memory is bounded by the two block sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a block of queries.
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024


def quantized(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``scale``, rounded down.

    Vectors that are NULL, have no id, or hold a NULL or non-finite component are left out.
    """
    finite = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    return vectors.where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("weights")
    )


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into blocks of at most ``rows``, each a row of ids, row starts, terms and weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                weights = part.column("weights")
                flat = weights.flatten().to_numpy().astype(np.int64)
                sizes = np.diff(weights.offsets.to_numpy())
                term = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                row = np.repeat(np.arange(len(part)), sizes)
                used = flat != 0
                packed = [part.column("vec_id").to_numpy().astype(np.int64), row[used].astype(np.int32), term[used].astype(np.int32), flat[used]]
                yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in packed], [f"{name}_{x}" for x in ("ids", "rows", "terms", "weights")])

    return vectors.mapInArrow(pack, ", ".join(f"{name}_{x} binary" for x in ("ids", "rows", "terms", "weights")))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                read = lambda name, kind: np.frombuffer(batch.column(name)[at].as_buffer(), kind)
                ids, queries = read("c_ids", np.int64), read("q_ids", np.int64)
                terms, rows, weights = read("c_terms", np.int32), read("c_rows", np.int32), read("c_weights", np.int64)
                order = np.lexsort((rows, terms))
                terms, rows, weights = terms[order], rows[order], weights[order]
                first = np.searchsorted(terms, np.arange(int(terms.max(initial=-1)) + 2))
                q_rows, q_terms, q_weights = read("q_rows", np.int32), read("q_terms", np.int32), read("q_weights", np.int64)
                begins = np.searchsorted(q_rows, np.arange(len(queries) + 1))
                found = []
                for number, query in enumerate(queries):
                    scores = np.zeros(len(ids), dtype=np.int64)
                    for i in range(begins[number], begins[number + 1]):
                        if q_terms[i] + 1 < len(first):
                            posting = slice(first[q_terms[i]], first[q_terms[i] + 1])
                            scores[rows[posting]] += q_weights[i] * weights[posting]
                    others = np.flatnonzero(ids != query)
                    kept = scores[others]
                    if len(kept) > k:
                        least = np.partition(kept, len(kept) - k)[len(kept) - k]
                        others = others[kept >= least]  # with all ties at the border
                    best = others[np.lexsort((ids[others], -scores[others]))[:k]]
                    found.append((np.full(len(best), query), ids[best], scores[best]))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and integer ``weights``.  Ties go to the smaller
    ``vec_id``.  A query is not matched with rows of its own id; a query with
    fewer than ``k`` others gets them all.  Terms that only one side has add
    nothing.  Repeated candidates count once each; a repeated query id is
    answered once, for the first of its vectors in order.
    """
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    left, right = _blocks(candidates, CANDIDATE_ROWS, "c"), _blocks(queries, QUERY_ROWS, "q")
    spark = candidates.sparkSession
    shares = spark.sparkContext.defaultParallelism
    left = left.withColumn("share", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(shares)))  # the ids alone begin alike in every partition
    right = right.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    each = left.join(right, "share").drop("share").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    # Spark cuts each task's matches down to the best k of a query before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
