"""Byte-level BPE encoding and decoding of whole columns of text.

Texts are first cut into pieces: contractions, runs of letters, of digits and of
other characters, each with a leading space if there is one, and white space.
The cut needs no regular expression.  Every character stands for a small function
from the state before it to the state after it; functions compose associatively,
so a prefix scan over their numbers gives the state after every character, and
the piece boundaries follow from neighbouring states.

Each distinct piece of a batch is then merged once, all pieces side by side, and
the result is kept for later batches.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.words import in_slices, mix, powers, text_buffer

# States after a character: other white space or the start of a text, a space, letters,
# digits, other characters, an apostrophe that begins a piece, that apostrophe with
# r, v or l, and a finished contraction.
WHITE, SPACE, LETTER, DIGIT, OTHER, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, CONTRACTED = range(10)
STATES = 10

# Kinds of characters: the letters that occur in contractions count each for itself.
KINDS = ["white", "space", "letter", "digit", "other", "'", "s", "t", "m", "d", "r", "v", "l", "e"]

#: Distinct pieces kept between batches; more are merged anew when they return.
KEPT_PIECES = 400_000


def _step(kind: str, state: int) -> int:
    """The state that a character of this kind leads to."""
    if kind in ("white", "space", "digit", "other"):
        return {"white": WHITE, "space": SPACE, "digit": DIGIT, "other": OTHER}[kind]
    if kind == "'":
        return OTHER if state in (SPACE, OTHER, QUOTE) else QUOTE
    after = {
        QUOTE: {"s": CONTRACTED, "t": CONTRACTED, "m": CONTRACTED, "d": CONTRACTED, "r": QUOTE_R, "v": QUOTE_V, "l": QUOTE_L},
        QUOTE_R: {"e": CONTRACTED},
        QUOTE_V: {"e": CONTRACTED},
        QUOTE_L: {"l": CONTRACTED},
    }
    return after.get(state, {}).get(kind, LETTER)


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function that characters compose to: its states, the composition table, whether it is constant, and the
    numbers of the kinds' own functions, in the middle of a text and at its start."""
    basic = [tuple(_step(kind, state) for state in range(STATES)) for kind in KINDS]
    basic += [(f[WHITE],) * STATES for f in basic]
    known = {f: i for i, f in enumerate(dict.fromkeys(basic))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in list(known):
            for new in (tuple(g[x] for x in f), tuple(f[x] for x in g)):
                if new not in known:
                    known[new] = len(known)
                    todo.append(new)
    all_of = list(known)
    table = np.array([[known[tuple(g[x] for x in f)] for g in all_of] for f in all_of], dtype=np.uint8)
    states = np.array(all_of, dtype=np.uint8)
    return states, table, (states == states[:, :1]).all(axis=1), np.array([known[f] for f in basic], dtype=np.uint8)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, KINDS.index("other"), dtype=np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = KINDS.index("letter" if major == "L" else "digit")
    kinds[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 0
    kinds[0x20] = KINDS.index("space")
    for kind in "'stmdrvle":
        kinds[ord(kind)] = KINDS.index(kind)
    return kinds


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset of every piece of consecutive texts, and per text the number of its first piece."""
    states, table, constant, basic = _functions()
    bytes_at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _kinds()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
    begins = np.searchsorted(bytes_at, offsets[:-1][np.diff(offsets) > 0])
    number = basic[kind]
    number[begins] = basic[kind[begins] + len(KINDS)]
    reach = 1
    open_at = np.flatnonzero(~constant[number])
    while len(open_at):  # the first character of a text is constant, so this ends
        number[open_at] = table[number[open_at - reach], number[open_at]]
        open_at = open_at[~constant[number[open_at]]]
        reach *= 2
    state = states[number, 0]

    white = kind <= 1
    group = np.array([0, 0, 1, 2, 3, 3, *[1] * 8], dtype=np.uint8)[kind]
    start = np.ones(len(kind), dtype=bool)
    start[1:] = group[1:] != group[:-1]
    start[1:] |= state[:-1] == CONTRACTED
    start[1:] &= ~((state[:-1] == SPACE) & ~white[1:])
    last_white = np.flatnonzero(white[:-1] & ~white[1:])
    last_white = last_white[~np.isin(last_white + 1, begins, assume_unique=True)]
    start[last_white] = True
    ended = np.flatnonzero(state == CONTRACTED)
    start[ended] = False
    start[ended[state[ended - 1] != QUOTE] - 1] = False
    start[begins] = True
    at = bytes_at[start]
    return at, np.searchsorted(at, offsets)


#: Slots of each table of pair ranks, and the multipliers that deal pairs to them.
SLOTS = 1 << 18
ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _slot(keys: np.ndarray, factor: int) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(factor)) >> np.uint64(46)).view(np.int64)


class Vocabulary:
    """Merge ranks of byte sequences, in arrays for merging many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.first_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for whole, rank in ranks.items():
            for cut in range(1, len(whole)):
                left, right = ranks.get(whole[:cut]), ranks.get(whole[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = rank
        self.size = size
        self.tables = []
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        while len(keys):  # what finds its slot taken goes to the next table
            factor = int(ODD[len(self.tables)])
            slots = _slot(keys, factor)
            _, first = np.unique(slots, return_index=True)
            held, ranked = np.full(SLOTS, -1, dtype=np.int64), np.zeros(SLOTS, dtype=np.int32)
            held[slots[first]], ranked[slots[first]] = keys[first], values[first]
            self.tables.append((factor, held, ranked))
            keys, values = np.delete(keys, first), np.delete(values, first)
        spelled = dict(zip(ranks.values(), ranks, strict=True))
        parts = [spelled.get(i, b"") for i in range(size)]
        self.bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.byte_starts = np.append(0, np.cumsum([len(x) for x in parts]))
        self.kept: dict[bytes, bytes] = {}

    def _pair_ranks(self, ids: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The rank of each id merged with its right neighbour, ``size`` where they don't merge."""
        out = np.full(len(ids), self.size, dtype=np.int64)
        at = np.flatnonzero(piece[1:] == piece[:-1])
        pair = ids[at] * self.size + ids[at + 1]
        for factor, held, ranked in self.tables:
            slot = _slot(pair, factor)
            fits = held[slot] == pair
            out[at[fits]] = ranked[slot[fits]]
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, 4 bytes each: its lowest-ranked pairs are merged until none is left."""
        piece = np.repeat(np.arange(len(pieces)), [len(x) for x in pieces])
        ids = self.first_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        done_ids, done_pieces = [], []
        while len(ids):
            rank = self._pair_ranks(ids, piece)
            begins = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lengths = np.diff(np.append(begins, len(ids)))
            least = np.minimum.reduceat(rank, begins)
            over = np.repeat(least == self.size, lengths)
            done_ids.append(ids[over])
            done_pieces.append(piece[over])
            merging = (rank == np.repeat(least, lengths)) & ~over
            at = np.flatnonzero(merging)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]  # of overlapping pairs the left one merges
            ids[at] = rank[at]
            stay = ~over
            stay[at + 1] = False
            ids, piece = ids[stay], piece[stay]
        ids, piece = np.concatenate(done_ids), np.concatenate(done_pieces)
        order = np.argsort(piece, kind="stable")
        ids, piece = ids[order].astype(np.int32), piece[order]
        return packed(ids, np.searchsorted(piece, np.arange(len(pieces) + 1)))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        begins, ends = self.byte_starts[ids], self.byte_starts[ids + 1]
        total = np.cumsum(ends - begins)
        shift = np.repeat(begins - np.append(0, total[:-1]), ends - begins)
        return self.bytes[np.arange(len(shift)) + shift]


def packed(ids: np.ndarray, first: np.ndarray) -> list[bytes]:
    """The ids between each two offsets as bytes."""
    whole, at = ids.astype(np.int32).tobytes(), (4 * first).tolist()
    return [whole[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def distinct_pieces(data: np.ndarray, at: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte strings among pieces that follow each other in ``data``, and which of them each piece is."""
    if not len(at):
        return [], np.zeros(0, np.int64)
    lengths = np.diff(np.append(at, len(data)))
    table = powers(np.uint64(0x9E3779B97F4A7C15), int(lengths.max()))
    inside = np.arange(len(data), dtype=np.int32) - np.repeat(at.astype(np.int32), lengths)
    codes = table[inside]
    codes *= data + np.uint64(1)
    hashes = mix(np.add.reduceat(codes, at) ^ (lengths.astype(np.uint64) << np.uint64(48)))
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(at[sample].tolist(), (at + lengths)[sample].tolist(), strict=True)], which


def encode_pieces(data: np.ndarray, at: np.ndarray, merge, kept: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in a row, and how many each piece has.  ``merge`` encodes pieces not seen lately."""
    pieces, which = distinct_pieces(data, at)
    missing = [x for x in pieces if x not in kept]
    if len(kept) + len(missing) > KEPT_PIECES:
        kept.clear()
        missing = pieces
    if missing:
        kept.update(zip(missing, merge(missing), strict=True))
    found = [kept[x] for x in pieces]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    flat = np.frombuffer(b"".join(found), dtype=np.int32)
    counts = sizes[which]
    ends = np.cumsum(counts)
    source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + counts, counts)
    return flat[np.arange(len(source)) + source], counts


def encode_texts(texts: pa.Array, merge, kept: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's begin."""
    data, offsets = text_buffer(texts)
    at, first = cut_pieces(data, offsets)
    ids, counts = encode_pieces(data, at, merge, kept)
    return ids, np.append(0, np.cumsum(counts))[first]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 byte sequence and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _round_trip(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for part in in_slices(batch, "text"):
                ids, first = encode_texts(part.column("text"), vocabulary.merge, vocabulary.kept)
                decoded = vocabulary.decode(ids)
                ends = np.append(0, np.cumsum(np.diff(vocabulary.byte_starts)[ids]))[first]
                tokens = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                binary = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(decoded)])
                yield pa.record_batch([part.column("doc_id"), tokens, binary], ["doc_id", "ids", "decoded"])

    return run


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(ranks) -> Vocabulary:
    """The broadcast ranks as a vocabulary, built once in each Python worker."""
    if ranks.value["key"] not in _LOADED:
        _LOADED.clear()
        _LOADED[ranks.value["key"]] = Vocabulary(ranks.value["ranks"])
    return _LOADED[ranks.value["key"]]


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document ``doc_id``, its token ``ids`` and the bytes ``decoded`` from them.

    The rank file at ``ranks_path`` is read on the driver.  Strings of special
    tokens are ordinary text.  A NULL text counts as empty: no ids, no bytes.
    Rows with a repeated or NULL ``doc_id`` stay as they are.
    """
    ranks = read_ranks(ranks_path)
    held = docs.sparkSession.sparkContext.broadcast({"key": hash(frozenset(ranks.items())), "ranks": ranks})
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _round_trip(held), "doc_id long, ids array<int>, decoded binary"
    )
