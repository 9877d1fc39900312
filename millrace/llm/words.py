"""Vectorised word hashing shared by the operators that compare word sequences.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), taken unchanged unless
``fold_case`` lower-cases A-Z.  Words are found and hashed with numpy over the
UTF-8 buffer of a whole Arrow batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed in one numpy pass; bounds the temporary arrays (about 40 bytes for each).
SLICE_BYTES = 1 << 20

#: Odd multiplier of the polynomial hashes and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation, as ``breaks`` for words without it.
PUNCTUATED = _SPACE.copy()
PUNCTUATED[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def powers(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_POWERS = powers(BASE, 4096)


def _power_table(count: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < count:
        _POWERS = powers(BASE, max(count, 2 * len(_POWERS)))
    return _POWERS


_INVERSES = powers(BASE_INVERSE, 4096)


def _inverse_table(count: int) -> np.ndarray:
    global _INVERSES
    if len(_INVERSES) < count:
        _INVERSES = powers(BASE_INVERSE, max(count, 2 * len(_INVERSES)))
    return _INVERSES


@dataclass
class Words:
    """The words of consecutive texts: byte spans, hashes, and where each text's words begin."""

    data: np.ndarray  # the texts' bytes, without separators
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # per text the index of its first word, and the total at the end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset; NULL counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text of a string column; ``breaks`` has the bytes that part words."""
    data, offsets = text_buffer(texts)
    solid = ~breaks[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text may end and the next begin without white space
    begins[edges] = solid[edges]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    finishes[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = solid[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + SLICE_BYTES, side="right")))
        low, high = starts[done], ends[upto - 1]
        lengths = ends[done:upto] - starts[done:upto]
        inside = np.arange(high - low, dtype=np.int64)
        held = np.repeat(starts[done:upto] - low, np.diff(np.append(starts[done:upto], high)))
        inside -= held  # each byte's place in its word; the white space after a word adds nothing
        terms = codes[data[low:high]] * _power_table(int(inside.max()) + 1)[inside]
        terms[~solid[low:high]] = 0
        hashes[done:upto] = np.add.reduceat(terms, starts[done:upto] - low) + lengths.astype(np.uint64)
        done = upto
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def hash_starts(words: Words, letters: int) -> np.ndarray:
    """The hash of the first bytes of each word, lower-cased; all of its bytes where it has fewer."""
    hashes = np.full(len(words.starts), letters, dtype=np.uint64)
    for place in range(letters):
        at = np.minimum(words.starts + place, max(len(words.data) - 1, 0))
        hashes += _FOLDED_CODES[words.data[at]] * _POWERS[place] * (words.starts + place < words.ends)
    return mix(hashes)


def span_hashes(words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of the run of words at each start, of its own length."""
    count = len(words.hashes)
    sums = np.append(np.uint64(0), np.cumsum(words.hashes * _power_table(count + 1)[:count]))
    return mix((sums[starts + lengths] - sums[starts]) * _inverse_table(count + 1)[starts] + lengths.astype(np.uint64))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``width`` words, and per word whether a run inside its text starts there.

    The array is as long as the words; where no whole run starts, its value means nothing.
    """
    count = len(words.hashes)
    sums = np.zeros(count + width + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _power_table(count + 1)[:count], out=sums[1 : count + 1])
    sums[count + 1 :] = sums[count]
    hashes = (sums[width : count + width] - sums[:count]) * _inverse_table(count + 1)[:count]
    last = np.repeat(words.first[1:], np.diff(words.first))
    return mix(hashes), np.arange(count) + width <= last


def in_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most_bytes`` of text each, one row at least."""
    offsets = text_buffer(batch.column(column))[1]
    row = 0
    while row < len(batch):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto
