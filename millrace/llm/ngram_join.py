"""Jaccard similarity join of documents on word shingles, with adaptive multi-match prefixes.

A document's set is its distinct ``width``-word shingles, ordered the same way
for all documents: rare ones first.  Similar sets share nearly all of their
shingles, so among the first ``n - required + l`` of each they share at least
``l``, for any ``l``.  A document whose prefix holds common shingles would meet
many others; it gets a longer prefix and a larger ``l``, so that a pair needs
more matches before its sets are compared.

How common a shingle is comes from a table of counters over all documents.  Its
size is fixed, whatever the corpus, which bounds what is broadcast; shingles that
share a counter only change the order, never the result.

Equal sets are joined once, by a representative.  Links are then looked for in
two steps, because only the components are wanted: first every member of a
candidate group against the group's smallest document, then only members that
are still in different components.  A large group of near copies so costs about
as many comparisons as it has members, and no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.config import scratch_dir, short_lived_shuffles, work_dir
from millrace.llm.components import connected_components
from millrace.llm.words import BASE, hash_words, in_slices, mix, powers

#: Counters of the frequency table, and how many travel in one row.
COUNTERS, BLOCK = 1 << 22, 1 << 12
#: Longest extension of a prefix.  It bounds work, not the result.
MOST_MATCHES = 8

SIGNATURE = "doc_id long, size int, sum long, blend long, matches int, prefix array<long>"


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other; and where each text's begin."""
    words = hash_words(texts, fold_case=True)
    counts = np.diff(words.first)
    hashes = np.zeros(len(words.hashes), dtype=np.uint64)
    short = np.repeat(np.minimum(counts, width), counts)
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], counts)
    factors = powers(BASE, width + 1)
    for ahead in range(width):
        reach = len(hashes) - ahead
        hashes[:reach] += words.hashes[ahead:] * factors[ahead + 1] * (short[:reach] > ahead)
    whole = place <= np.repeat(np.maximum(counts - width, 0), counts)
    hashes, doc = mix(hashes[whole] + short[whole].astype(np.uint64)), np.repeat(np.arange(len(texts)), counts)[whole]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _count(hashes_of):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in in_slices(batch, "text"):
                hashes = hashes_of(part.column("text"))
                totals += np.bincount((hashes >> np.uint64(42)).astype(np.int64), minlength=COUNTERS)
        blocks = totals.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        for at in range(0, len(used), 256):
            some = used[at : at + 256]
            counts = [blocks[i].astype(np.min_scalar_type(blocks[i].max())).tobytes() for i in some]  # as narrow as a block allows
            yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(counts, pa.binary())], ["block", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts.as_buffer(), f"u{len(counts.as_buffer()) // BLOCK}").astype(np.uint64)
    # Half powers of two are exact enough for an order and fit a byte.
    levels = [np.round(2 * np.log2(x + np.uint64(1))).astype(np.uint8).tobytes() for x in totals.values()]
    yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])


def shingle_frequencies(docs: DataFrame, hashes_of) -> np.ndarray:
    """How common the shingles of each counter are, in half powers of two: ``COUNTERS`` bytes, whatever the input.

    ``hashes_of`` gives the shingle hashes of a column of texts.
    """
    counted = docs.mapInArrow(_count(hashes_of), "block int, counts binary")
    rows = counted.repartition("block").mapInArrow(_add_up, "block int, levels binary").collect()
    table = np.zeros((COUNTERS // BLOCK, BLOCK), dtype=np.uint8)
    for block, levels in rows:
        table[block] = np.frombuffer(levels, np.uint8)
    return table.reshape(-1)


def _sign(width: int, percent: int, frequencies):
    """Per document: the size of its set, two sums that tell sets apart, its matches needed and its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequencies.value
        usual = 2.0 ** (np.median(table) / 2)
        for batch in batches:
            for part in in_slices(batch, "text"):
                hashes, first = _sets(part.column("text"), width)
                sizes = np.diff(first)
                doc = np.repeat(np.arange(len(part)), sizes)
                level = table[(hashes >> np.uint64(42)).astype(np.int64)]
                order = np.lexsort((hashes, level, doc))
                ranked, cost = hashes[order], 2.0 ** (level[order] / 2)
                sums = np.add.reduceat(np.append(hashes, np.uint64(0)), first[:-1]) * (sizes > 0)
                blends = np.add.reduceat(np.append(mix(hashes ^ BASE), np.uint64(0)), first[:-1]) * (sizes > 0)
                required = -(-percent * sizes // 100)
                base = np.where(sizes > 0, sizes - required + 1, 0)
                running = np.append(0.0, np.cumsum(cost))
                excess = (running[first[:-1] + base] - running[first[:-1]]) / np.maximum(base, 1) / usual
                matches = 1 + np.floor(np.log2(np.maximum(excess, 1))).astype(np.int64)
                matches = np.clip(matches, 1, np.clip(required, 1, MOST_MATCHES))
                length = np.where(sizes > 0, base + matches - 1, 0)
                ends = np.cumsum(length)
                taken = np.repeat(first[:-1] - ends + length, length) + np.arange(length.sum())
                yield pa.record_batch(
                    [
                        part.column("doc_id"),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(sums.view(np.int64)),
                        pa.array(blends.view(np.int64)),
                        pa.array(matches.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ranked[taken].view(np.int64))),
                    ],
                    ["doc_id", "size", "sum", "blend", "matches", "prefix"],
                )

    return run


def _whole_sets(width: int):
    """The set of each text; texts whose set has another ``sum`` are another row of the same document and left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                hashes, first = _sets(part.column("text"), width)
                sums = np.add.reduceat(np.append(hashes, np.uint64(0)), first[:-1]) * (np.diff(first) > 0)
                own = pa.array(sums.view(np.int64) == part.column("sum").to_numpy())
                sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"]).filter(own)

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return run


def _links(docs: DataFrame, pairs: DataFrame, prefixes: DataFrame, width: int, percent: int, store: str) -> DataFrame:
    """The pairs whose sets are alike.  Sets are built only for documents in pairs that share enough of their prefixes."""
    spark = docs.sparkSession
    _enough_matches(pairs, prefixes).write.parquet(f"{store}-pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{store}-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(prefixes.select("doc_id", "sum"), "doc_id")
    docs.join(wanted, "doc_id").mapInArrow(_whole_sets(width), "doc_id long, shingles binary").write.parquet(f"{store}-sets")
    sets = spark.read.schema("doc_id long, shingles binary").parquet(f"{store}-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_verify(percent), "a long, b long")


def _enough_matches(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs that share as many prefix shingles as the less demanding document asks for."""
    x, y = (prefixes.select(F.col("doc_id").alias(k), F.struct("matches", "prefix").alias(f"of_{k}")) for k in "ab")
    needed = F.least("of_a.matches", "of_b.matches")
    own = [F.slice(f"of_{k}.prefix", F.lit(1), F.size(f"of_{k}.prefix") - F.col(f"of_{k}.matches") + needed) for k in "ab"]
    return pairs.join(x, "a").join(y, "b").where(F.size(F.array_intersect(*own)) >= needed).select("a", "b")


def _meeting(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents from different components that share a shingle early enough in their order to be alike.

    Before a common shingle only leading shingles that other documents have too can be common; after it, all may be.
    """
    common = "least(x.earlier, y.earlier) + least(x.size - x.place, y.size - y.place)"
    alike = f"(100 + {percent}) * ({common}) >= {percent} * (x.size + y.size)"
    met = left.alias("x").join(right.alias("y"), F.expr(f"x.shingle = y.shingle AND x.component != y.component AND {alike}"))
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are runs of other than ASCII white space, with A-Z lower-cased; a text
    of fewer than ``width`` words has its whole sequence as its one shingle.  Two
    documents are linked when their sets' intersection is at least ``percent``
    percent of their union.  ``component_id`` is the smallest ``doc_id`` that can
    be reached over links, the document's own included.

    Texts that are NULL or hold no word have size 0 and no links.  Rows with a
    repeated ``doc_id`` stay rows; a row with a NULL one is kept and has no links.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = work_dir(spark, "similar_documents")
    with short_lived_shuffles(spark), scratch_dir(spark, "ngram_join") as store:
        _components(docs, width, percent, store).write.parquet(result)
    return spark.read.schema("doc_id long, n_shingles long, component_id long").parquet(result)


def _components(docs: DataFrame, width: int, percent: int, store: str) -> DataFrame:
    """The result of ``similar_documents``, which needs the tables in ``store``."""
    spark = docs.sparkSession
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(docs.select("text"), lambda texts: _sets(texts, width)[0]))
    docs.mapInArrow(_sign(width, percent, frequencies), SIGNATURE).write.parquet(f"{store}/signatures")
    signed = spark.read.schema(SIGNATURE).parquet(f"{store}/signatures")

    same = ["size", "sum", "blend"]
    groups = signed.where("size > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    prefixes = signed.join(groups, [*same, "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    # The matches beyond the first are counted later; one of the leading shingles is always shared.
    leading = F.slice("prefix", F.lit(1), F.size("prefix") - F.col("matches") + 1)
    tokens = prefixes.select("doc_id", "size", F.posexplode(leading).alias("place", "shingle")).repartition("shingle")  # one shuffle to count and to join
    shared = tokens.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).where("hub < other")
    earlier = F.row_number().over(Window.partitionBy("doc_id").orderBy("place")) - 1
    tokens.join(shared.drop("other"), "shingle").withColumn("earlier", earlier).write.parquet(f"{store}/tokens")
    tokens = spark.read.parquet(f"{store}/tokens")

    near = tokens.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), "size")
    sizes = tokens.select(F.col("doc_id").alias("a"), F.col("size").alias("hub_size")).distinct()
    near = near.distinct().join(sizes, "a").where(f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)")
    _links(docs, near.select("a", "b"), prefixes, width, percent, f"{store}/near").write.parquet(f"{store}/near")
    links = spark.read.schema("a long, b long").parquet(f"{store}/near")

    part = connected_components(links).select(F.col("id").alias("doc_id"), "component")
    placed = tokens.join(part, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = placed.groupBy("shingle").agg(F.min_by("component", "doc_id").alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(main.where("low < high").select("shingle", "main"), "shingle")
    apart = _meeting(placed.where("component != main"), placed, percent)
    links = links.union(_links(docs, apart, prefixes, width, percent, f"{store}/apart"))

    found = connected_components(links).select(F.col("id").alias("doc_id"), "component")
    grouped = signed.select("doc_id", *same).join(groups.withColumnRenamed("doc_id", "head"), same, "left")
    return (
        grouped.join(found.withColumnRenamed("doc_id", "head"), "head", "left")
        .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "head", "doc_id").alias("component_id"))
    )
