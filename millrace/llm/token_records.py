r"""Tokenized corpora as files of length-delimited binary records.

A shard is a file of records in ascending ``doc_id`` order, one for each document:

====== ==================================================================
bytes  content (integers are little-endian)
====== ==================================================================
8      length of the body
4      masked CRC-32 of the length
1      0 if the document has no id, else 1
8      document id
1      bytes for each token id: 2 or 4
...    token ids, the end id last
4      masked CRC-32 of the body, which runs from the id flag to the last token
1      line feed
====== ==================================================================

A mask keeps the checksum of data that itself holds checksums from being trivial.
Shards are written by Spark's own writer, so a failed or repeated task leaves no
partial file, on any store that Spark can write.  A separate index has the place
of each record for readers that visit documents in another order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_texts, packed
from millrace.llm.words import SLICE_BYTES, in_slices

#: Text in a shard, about; a reader holds one shard at a time.
SHARD_BYTES = 24 << 20

INDEX = "shard string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long"


def masked(checksum: int) -> int:
    """A checksum rotated by 15 bits plus a constant."""
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    body = struct.pack("<BqB", doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked(zlib.crc32(length))), body, struct.pack("<I", masked(zlib.crc32(body)))))


def unframe(shard: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """The document id and token ids of the record at an offset, and the offset of the next record."""
    length = bytes(shard[at : at + 8])
    size, start = int.from_bytes(length, "little"), at + 12
    if int.from_bytes(shard[at + 8 : start], "little") != masked(zlib.crc32(length)):
        raise ValueError(f"corrupt record length at offset {at}")
    body = shard[start : start + size]
    if int.from_bytes(shard[start + size : start + size + 4], "little") != masked(zlib.crc32(body)):
        raise ValueError(f"corrupt record at offset {at}")
    known, doc_id, width = struct.unpack("<BqB", body[:10])
    return doc_id if known else None, np.frombuffer(body[10:], dtype=f"<u{width}"), start + size + 5


_TOKENIZERS: dict = {}


#: Pieces of text that the tokenizer gets in one string.
JOINED = 256
#: How pieces begin that may be joined: a space and the first byte of a character that is no white space for sure.
JOINABLE = {bytes([0x20, x]) for x in range(0x21, 0x100) if x not in (0xC2, 0xE1, 0xE2, 0xE3)}


def _merge_joined(made, lengths: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of pieces that each begin with a space before another character, and how many each piece has.

    Such pieces are cut apart again where they follow one another, so many go into one
    string.  ``lengths`` has the bytes of each token, which tell where a piece's ids end.
    """
    texts = (b"".join(pieces[at : at + JOINED]).decode() for at in range(0, len(pieces), JOINED))
    found = [np.array(made.encode_batch_fast([x], add_special_tokens=False)[0].ids, np.int32) for x in texts]  # one at a time keeps memory low
    ids = np.concatenate([np.zeros(0, np.int32), *found])
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    last = np.searchsorted(np.cumsum(lengths[ids]), ends, side="right")
    return ids, np.diff(last, prepend=0)


def _frames(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        text = tokenizer.value
        if text not in _TOKENIZERS:
            made = Tokenizer.from_str(text)
            lengths = np.zeros(1 + max(made.get_vocab().values()), dtype=np.int64)
            for token, number in made.get_vocab().items():
                lengths[number] = len(token)  # a character stands for a byte
            _TOKENIZERS[text] = made, lengths, {}
        made, lengths, kept = _TOKENIZERS[text]
        added = [x.content for x in made.get_added_tokens_decoder().values()]
        joinable = not any(" " in x for x in added)  # or joined pieces could spell an added token

        def merge(pieces: list[bytes]) -> list[bytes]:
            joined = [joinable and x[:2] in JOINABLE for x in pieces]
            ids, counts = _merge_joined(made, lengths, [x for x, y in zip(pieces, joined, strict=True) if y])
            whole = iter(packed(ids, np.append(0, np.cumsum(counts))))
            single = [x.decode() for x, y in zip(pieces, joined, strict=True) if not y]
            alone = (np.array(x.ids, np.int32).tobytes() for x in made.encode_batch_fast(single, add_special_tokens=False))
            return [next(whole if y else alone) for y in joined]

        for batch in batches:
            for part in in_slices(batch, "text", 2 * SLICE_BYTES):
                texts = part.column("text").fill_null("")
                holds = np.zeros(len(texts), dtype=bool)
                for token in added:
                    holds |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
                # Texts with an added token are encoded whole.  No piece of another text can hold one, so none is looked for there.
                made.encode_special_tokens = False
                whole = {i: made.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(holds).tolist()}
                made.encode_special_tokens = True
                ids, first = encode_texts(pc.if_else(pa.array(holds), "", texts), merge, kept)
                rows = [whole.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True))]
                records = [frame(i, np.append(x, end_id).astype(np.int64)) for i, x in zip(part.column("doc_id").to_pylist(), rows, strict=True)]
                yield pa.record_batch([pa.array(records, pa.binary())], ["value"])

    return run


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the records of all documents to new shards in ``folder``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, read
    on the driver.  Distinct pieces of text are encoded once for each batch.  The
    string of a token that the file adds, such as a special one, becomes its id, as
    the library does by default.  ``end_id`` ends each document.
    A NULL text counts as empty; rows with a NULL ``doc_id`` come first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(1 + total // SHARD_BYTES, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_frames(tokenizer, end_id), "value binary").selectExpr("cast(value as string) value").write.text(folder)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in INDEX.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            shard, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while at < len(shard):
                doc_id, ids, following = unframe(shard, at)
                rows.append((path, at, following - at, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                at, before = following, before + len(ids)
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.record_batch([pa.array(x, pa.string() if n == "shard" else pa.int64()) for n, x in zip(names, columns, strict=True)], names)


def index_token_records(spark, folder: str, index: str) -> DataFrame:
    """Read all shards back, check them, write the index of their records to ``index`` and return it.

    Per record: its ``shard``, ``offset`` and ``length``, the ``doc_id``, the token
    ids ``before`` it in the shard, ``n_tokens`` with the end id, and the CRC-32 of
    the ids as little-endian 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    files.mapInArrow(_scan, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_token_records(spark, folder: str, wanted: DataFrame) -> DataFrame:
    """The ``doc_id`` and token ``ids`` of the index rows in ``wanted``, without scanning other records."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets").to_pylist(), strict=True):
                found = [unframe(memoryview(content.as_buffer()), at)[:2] for at in offsets]
                yield pa.record_batch(
                    [pa.array([i for i, _ in found], pa.int64()), pa.array([x.astype(np.int32) for _, x in found], pa.list_(pa.int32()))],
                    ["doc_id", "ids"],
                )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    places = wanted.groupBy(F.col("shard").alias("path")).agg(F.collect_list("offset").alias("offsets"))
    return files.join(places, "path").select("content", "offsets").mapInArrow(take, "doc_id long, ids array<int>")


def token_positions(index: DataFrame) -> DataFrame:
    """Per document of an index: ``doc_id``, the number of ids of all documents before it as ``start``, ``n_tokens``, ``ids_crc32``."""
    number = F.regexp_extract("shard", r"part-(\d+)", 1).cast("int").alias("number")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select("*", number)
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard, not for each document
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shard_start"))
    return index.join(shards, "shard").select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
