"""Alignment of the tokens that two tokenizers cut the same texts into.

Tokenizer A is a byte-level BPE, tokenizer B a piece model that puts a space before
each text, so both encode a space and the text.  Wherever a token of A and one of B
end at the same byte, a group ends: the smallest stretches that both cut alike.

The two lists of token ends are compared at the current shift between their places.
While they agree, the compared stretch doubles, so one-to-one tokens are jumped over
in a few steps.  Where they differ, the shorter token's side moves on until both end
together again, which gives the new shift.  Thousands of places of a batch do this
side by side in numpy.

How often two ids are linked is counted over the whole corpus.  The counts of the
most frequent pairs, a bounded number, are broadcast; links of all other pairs are
joined with their counts in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.config import work_dir
from millrace.llm.bpe import Vocabulary, cut_pieces, encode_pieces, packed, read_ranks
from millrace.llm.words import in_slices, text_buffer

#: Pairs of ids whose counts are broadcast, at most: 17 bytes each.
BROADCAST_PAIRS = 1 << 20

#: Distinct pairs that a task counts before it passes them on.
COUNTED_PAIRS = 1 << 20

#: Tokens of A between two places where the comparison of a batch begins.
STRETCH = 64

#: Bytes of distinct pieces kept between batches.
KEPT_BYTES = 32 << 20


@dataclass
class Links:
    """Pairs of overlapping tokens, by their places in both lists, and which tokens end a group."""

    a: np.ndarray
    b: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray


def _meet(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Move each pair of places on until its tokens end together.  Gives the pairs passed, and their numbers."""
    number = np.arange(len(a))
    while len(number):
        yield number, a, b
        left, right = ends_a[a], ends_b[b]
        apart = left != right
        number = number[apart]
        a, b = (a + (left < right))[apart], (b + (left > right))[apart]


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Links:
    """Link the tokens of two lists that cover the same bytes; each list has its tokens' ends in ascending order."""
    closes_a, closes_b = np.zeros(len(ends_a), dtype=bool), np.zeros(len(ends_b), dtype=bool)
    if not len(ends_a):
        return Links(np.zeros(0, np.int64), np.zeros(0, np.int64), closes_a, closes_b)
    # Where comparisons begin: the first token after a common end at or behind every STRETCH-th token.
    a = np.arange(STRETCH - 1, len(ends_a) - 1, STRETCH)
    b = np.searchsorted(ends_b, ends_a[a])
    for number, at, to in _meet(ends_a, ends_b, a.copy(), b.copy()):
        a[number], b[number] = at, to
    a, first = np.unique(a, return_index=True)
    a, b = np.append(0, a + 1), np.append(0, b[first] + 1)
    stop = np.append(a[1:], len(ends_a))
    linked_a, linked_b, run_a, run_b, runs = [], [], [], [], []
    while len(a := a[open_ := a < stop]):
        b, stop = b[open_], stop[open_]
        going, reach = np.arange(len(a)), 1
        while len(going):  # one-to-one stretches: compare twice as many ends each time
            ahead = np.arange(reach)
            ours = np.minimum(a[going, None] + ahead, len(ends_a) - 1)
            theirs = np.minimum(b[going, None] + ahead, len(ends_b) - 1)
            alike = (ends_a[ours] == ends_b[theirs]) & (a[going, None] + ahead < stop[going, None])
            run = np.where(alike.all(axis=1), reach, alike.argmin(axis=1))
            run_a.append(a[going])
            run_b.append(b[going])
            runs.append(run)
            a[going] += run
            b[going] += run
            going, reach = going[run == reach], 2 * reach
        inside = np.flatnonzero(a < stop)
        at, to = a[inside], b[inside]
        for number, passed_a, passed_b in _meet(ends_a, ends_b, at.copy(), to.copy()):
            linked_a.append(passed_a)
            linked_b.append(passed_b)
            at[number], to[number] = passed_a, passed_b
        closes_a[at], closes_b[to] = True, True
        a[inside], b[inside] = at + 1, to + 1
    runs = np.concatenate(runs)
    inner = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    same_a, same_b = np.repeat(np.concatenate(run_a), runs) + inner, np.repeat(np.concatenate(run_b), runs) + inner
    closes_a[same_a], closes_b[same_b] = True, True
    return Links(np.concatenate([*linked_a, same_a]), np.concatenate([*linked_b, same_b]), closes_a, closes_b)


class PieceModel:
    """A piece model with byte fallback, whose pieces hold spaces only at their start."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.kept: dict[bytes, bytes] = {}
        self.space = [self.model.piece_to_id("▁")]
        spelled = []
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            if self.model.is_byte(number):
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_control(number) or self.model.is_unknown(number):
                spelled.append(b"")
            else:
                spelled.append(piece.replace("▁", " ").encode())
        if any(b" " in x.lstrip(b" ") for x in spelled):
            raise ValueError("a piece has a space behind other characters, so texts can't be encoded word by word")
        self.spelled = spelled

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, 4 bytes each.  The model itself adds the first space of a piece."""
        found = self.model.encode([x[1:].decode() for x in pieces], num_threads=1)
        found = [x or self.space for x in found]  # a single space at the end of a text: the model adds none to nothing
        first = np.append(0, np.cumsum([len(x) for x in found]))
        return packed(np.fromiter((i for x in found for i in x), np.int32, int(first[-1])), first)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of spaces with the word behind it begins, and per text the number of its first one."""
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(begins)
    return at, np.searchsorted(at, offsets)


class Spelling:
    """The bytes of each id, and its decimal digits with each mark that may follow."""

    def __init__(self, spelled: list[bytes]):
        self.lengths = np.array([len(x) for x in spelled])
        self.bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.digits = {mark: np.array([b"%d%c" % (i, mark) for i in range(len(spelled))], dtype=object) for mark in b",|;"}

    def decode(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        shift = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.bytes[np.arange(len(shift)) + shift]


class Pair:
    """Both tokenizers, as a Python worker keeps them."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.ranked, self.pieces = Vocabulary(ranks), PieceModel(model)
        spelled = {i: x for x, i in ranks.items()}
        self.a = Spelling([spelled.get(i, b"") for i in range(max(spelled) + 1)])
        self.b = Spelling(self.pieces.spelled)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A with each text's first, ids of B with each text's first, of a space and each text.

        Texts that are empty, or that B changes, have none.
        """
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.fill_null(texts.cast(pa.large_string()), nothing)
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, space))
        while True:
            data, offsets = text_buffer(texts)
            at, first = _word_starts(data, offsets)
            ids_b, counts = encode_pieces(data, at, self.pieces.merge, self.pieces.kept)
            first_b = np.append(0, np.cumsum(counts))[first]
            sizes = np.append(0, np.cumsum(self.b.lengths[ids_b]))[first_b]
            changed = np.diff(sizes) != np.diff(offsets)
            if not changed.any():
                differs = np.flatnonzero(self.b.decode(ids_b) != data)
                changed[np.searchsorted(offsets, differs, side="right") - 1] = True
            if not changed.any():
                break
            texts = pc.if_else(pa.array(changed), nothing, texts)
        at, first = cut_pieces(data, offsets)
        ids_a, counts = encode_pieces(data, at, self.ranked.merge, self.ranked.kept)
        for kept in (self.pieces.kept, self.ranked.kept):
            if sum(map(len, kept)) > KEPT_BYTES:  # texts without spaces are long pieces that never return
                kept.clear()
        return ids_a, np.append(0, np.cumsum(counts))[first], ids_b, first_b

    def link(self, ids_a: np.ndarray, ids_b: np.ndarray) -> Links:
        return align(np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b]))

    def codes(self, links: Links, ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
        """The linked ids of each link as one number."""
        return ids_a[links.a].astype(np.int64) * len(self.b.lengths) + ids_b[links.b]

    def groups(self, links: Links, ids_a, first_a, ids_b, first_b) -> list[bytes]:
        """Per text its groups: ids of A, a bar, ids of B, and semicolons between groups."""
        past_a, past_b = np.flatnonzero(links.closes_a) + 1, np.flatnonzero(links.closes_b) + 1
        group_a = np.cumsum(links.closes_a) - links.closes_a
        group_b = np.cumsum(links.closes_b) - links.closes_b
        out = np.empty(len(ids_a) + len(ids_b), dtype=object)
        shown = [self.a.digits[ord(",")][ids_a], self.b.digits[ord(",")][ids_b]]
        shown[0][past_a - 1] = self.a.digits[ord("|")][ids_a[past_a - 1]]
        shown[1][past_b - 1] = self.b.digits[ord(";")][ids_b[past_b - 1]]
        out[np.arange(len(ids_a)) + np.append(0, past_b)[group_a]] = shown[0]
        out[np.arange(len(ids_b)) + past_a[group_b]] = shown[1]
        return [b"".join(out[i:j].tolist())[:-1] for i, j in zip((first_a + first_b)[:-1], (first_a + first_b)[1:], strict=True)]


_PAIRS: dict[tuple, Pair] = {}


def _pair(files) -> Pair:
    """The broadcast tokenizers, made once in each Python worker."""
    key = files.value["key"]
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = Pair(files.value["ranks"], files.value["model"])
    return _PAIRS[key]


TOKENS = "row long, doc_id long, a binary, b binary"


def _binary(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """The ids of each text as 4-byte or, where all fit, 2-byte numbers."""
    ends = pa.py_buffer((first * ids.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(ids))])


def _encode(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(files)
        narrow = [np.uint16 if len(x.lengths) <= 1 << 16 else np.uint32 for x in (pair.a, pair.b)]
        for batch in batches:
            for part in in_slices(batch, "text"):
                ids_a, first_a, ids_b, first_b = pair.encode(part.column("text"))
                tokens = _binary(ids_a.astype(narrow[0]), first_a), _binary(ids_b.astype(narrow[1]), first_b)
                yield pa.record_batch([part.column("row"), part.column("doc_id"), *tokens], ["row", "doc_id", "a", "b"])

    return run


def _ids(column: pa.Array, vocabulary: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """Stored ids, and each text's first."""
    width = np.uint16 if len(vocabulary.lengths) <= 1 << 16 else np.uint32
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return whole.copy().view(width).astype(np.int64), (offsets - offsets[0]) // width().itemsize


def _token_slices(batch: pa.RecordBatch, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most_bytes`` of A's ids each, one row at least."""
    ends, row = np.cumsum(pc.binary_length(batch.column("a")).to_numpy()), 0
    while row < len(batch):
        upto = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most_bytes, side="right")))
        yield batch.slice(row, upto - row)
        row = upto


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    begins = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[begins], np.add.reduceat(counts[order], begins)


def _count(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = _pair(files), []
        for batch in batches:
            for part in _token_slices(batch):
                ids_a, ids_b = _ids(part.column("a"), pair.a)[0], _ids(part.column("b"), pair.b)[0]
                if len(ids_a):
                    held.append(np.unique(pair.codes(pair.link(ids_a, ids_b), ids_a, ids_b), return_counts=True))
                if sum(len(x) for x, _ in held) > 2 * COUNTED_PAIRS:
                    held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
                    if len(held[0][0]) > COUNTED_PAIRS:
                        yield pa.record_batch([pa.array(x) for x in held.pop()], ["pair", "n"])
        if held:
            yield pa.record_batch([pa.array(x) for x in _summed(*map(np.concatenate, zip(*held, strict=True)))], ["pair", "n"])

    return run


SUMS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, rare array<long>"


def _sum(files, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, (known, counts, best) = _pair(files), frequent.value
        for batch in batches:
            for part in _token_slices(batch):
                (ids_a, first_a), (ids_b, first_b) = _ids(part.column("a"), pair.a), _ids(part.column("b"), pair.b)
                links, texts = pair.link(ids_a, ids_b), len(part)
                text = np.repeat(np.arange(texts), np.diff(first_a))[links.a]
                codes, which = np.unique(pair.codes(links, ids_a, ids_b), return_inverse=True)
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                found = known[at] == codes if len(known) else np.zeros(len(codes), dtype=bool)
                totals = np.zeros((2, texts), dtype=np.int64)
                if len(known):
                    np.add.at(totals[0], text, np.where(found, counts[at], 0)[which])
                    np.add.at(totals[1], text, (found & best[at])[which].astype(np.int64))
                lost = np.flatnonzero(~found[which])
                lost = lost[np.argsort(text[lost], kind="stable")]
                rare = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[lost], np.arange(texts + 1)).astype(np.int32)), pa.array(codes[which[lost]])
                )
                n_groups = np.diff(np.append(0, np.cumsum(links.closes_a))[first_a])
                n_a, n_b = np.diff(first_a), np.diff(first_b)
                digests = [hashlib.sha256(x).hexdigest() if x else "" for x in pair.groups(links, ids_a, first_a, ids_b, first_b)]
                columns = [n_a, n_b, n_groups, n_a + n_b - n_groups, totals[1], totals[0], digests, rare]
                names = [x.split()[0] for x in SUMS.split(", ")]
                yield pa.record_batch([part.column("row"), part.column("doc_id"), *map(pa.array, columns[:-1]), rare], names)

    return run


def _frequent(pairs: DataFrame, most: int) -> tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The least count that at most ``most`` pairs reach, a power of two, and the sorted pairs that do."""
    sizes = dict(pairs.groupBy(F.length(F.bin("n")).alias("bits")).count().collect())  # at most 63 rows
    bits, total = 64, 0
    while bits > 1 and total + sizes.get(bits - 1, 0) <= most:
        bits -= 1
        total += sizes.get(bits, 0)
    least = 1 << (bits - 1)
    found = pairs.where(F.col("n") >= F.lit(float(least))).select("pair", "n", "best").toArrow().combine_chunks()
    order = np.argsort(found["pair"].to_numpy())
    return least, tuple(found[x].to_numpy()[order] for x in ("pair", "n", "best"))


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per document how the tokens of both tokenizers for its text relate.

    ``n_a``, ``n_b``, ``n_groups``: tokens and groups.  ``n_links``: pairs of
    tokens that share a byte.  A pair of ids counts as often as it is linked in all
    texts together: ``count_sum`` is the sum over the document's links, and
    ``n_best`` the number of links whose count no other partner of their B id
    exceeds.  ``groups`` is the SHA-256 of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    ``ranks_path`` and ``model_path`` are read on the driver.  Strings of special
    tokens are ordinary text.  A text that is NULL or empty, or that the piece model
    changes, has no tokens: zeros and an empty ``groups``.  Rows with a repeated or
    NULL ``doc_id`` stay as they are; other columns are left out.  The tokens are
    stored once, so a lost executor repeats no more than its own part.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    ranks = read_ranks(ranks_path)
    files = spark.sparkContext.broadcast({"key": (ranks_path, model_path), "ranks": ranks, "model": model})
    store = work_dir(spark, "alignment")

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered.mapInArrow(_encode(files), TOKENS).write.option("compression", "zstd").parquet(f"{store}/tokens")
    tokens = spark.read.schema(TOKENS).parquet(f"{store}/tokens")

    partners = Window.partitionBy("b")  # as many rows as A has ids, at most
    pairs = tokens.mapInArrow(_count(files), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.withColumn("b", F.col("pair") % _size(files)).withColumn("best", F.col("n") == F.max("n").over(partners))
    pairs.select("pair", "n", "best").write.parquet(f"{store}/pairs")
    pairs = spark.read.schema("pair long, n long, best boolean").parquet(f"{store}/pairs")

    least, frequent = _frequent(pairs, broadcast_pairs)
    tokens.mapInArrow(_sum(files, spark.sparkContext.broadcast(frequent)), SUMS).write.parquet(f"{store}/sums")
    sums = spark.read.schema(SUMS).parquet(f"{store}/sums")
    rare = sums.select("row", F.explode("rare").alias("pair")).join(pairs.where(F.col("n") < F.lit(float(least))), "pair")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best"))
    more = {"count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)), "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))}
    return sums.join(rare, "row", "left").withColumns(more).drop("row", "rare", "more", "more_best")


def _size(files) -> int:
    """The number of ids of tokenizer B."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=files.value["model"]).get_piece_size()
