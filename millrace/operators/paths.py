"""Heaviest paths in many small dependency graphs.

A build run is one graph of at most its project's models, so each graph is small
while their number grows with the data.  Spark gathers every graph in one row with
a single shuffle; the path is then found row by row in Arrow batches.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heaviest_path(nodes: list[dict]) -> tuple[int, list[str]] | None:
    """The greatest sum of weights along a path and the names on it; None if the graph has a circle.

    ``nodes`` have an ``id``, a ``name``, a non-negative ``weight`` and the ids they
    depend on as ``parents``; parents that are no nodes are ignored.
    """
    by_id = {node["id"]: node for node in nodes}
    parents = {i: {p for p in node["parents"] or () if p in by_id} for i, node in by_id.items()}
    children = {i: [] for i in by_id}
    for i, found in parents.items():
        for parent in found:
            children[parent].append(i)
    waiting = {i: len(found) for i, found in parents.items()}
    ready, best, before = deque(i for i, n in waiting.items() if not n), {}, {}
    while ready:
        i = ready.popleft()
        before[i] = max(parents[i], key=lambda p: (best[p], p), default=None)
        best[i] = by_id[i]["weight"] + best.get(before[i], 0)
        for child in children[i]:
            waiting[child] -= 1
            if not waiting[child]:
                ready.append(child)
    if len(best) < len(by_id):
        return None
    at, path = max(best, key=lambda i: (best[i], i), default=None), []
    total = best.get(at, 0)
    while at is not None:
        path.append(by_id[at]["name"])
        at = before[at]
    return total, path[::-1]


def heaviest_paths(nodes: DataFrame, graph: str) -> DataFrame:
    """Per value of the column ``graph``: the ``weight`` of its heaviest path and the names on the ``path``.

    ``nodes`` has the columns ``id``, ``name``, ``weight`` and ``parents``, and each
    node of a graph once.  A graph with a circle has NULL in both results.
    """
    gathered = nodes.groupBy(graph).agg(F.collect_list(F.struct("id", "name", "weight", "parents")).alias("nodes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [heaviest_path(x) or (None, None) for x in batch.column("nodes").to_pylist()]
            weights, paths = pa.array([w for w, _ in found], pa.int64()), pa.array([p for _, p in found], pa.list_(pa.string()))
            yield pa.record_batch([batch.column(graph), weights, paths], [graph, "weight", "path"])

    schema = T.StructType([gathered.schema[graph], T.StructField("weight", T.LongType()), T.StructField("path", T.ArrayType(T.StringType()))])
    return gathered.mapInArrow(run, schema)
