"""Word hashes of many texts at once, as numpy arrays.

Texts stay the UTF-8 bytes that Arrow hands over. Words are runs of bytes
other than space and \\t \\n \\v \\f \\r; equal words (A-Z and a-z alike, if asked
for) get equal 64-bit hashes, in any text and any process. On request ASCII
punctuation separates words as well.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, to bound the memory of
#: a task; a longer text makes a group of its own.
GROUP_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BLANK_OR_MARK = _BLANK.copy()
_BLANK_OR_MARK[list(string.punctuation.encode())] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD, _INVERSE = _powers(_STEP, GROUP_BYTES), _powers(_BACK, GROUP_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Words(NamedTuple):
    """The words of a group of texts."""

    rows: slice  # of the array they came from
    hashes: np.ndarray  # one per word
    first: np.ndarray  # position of each text's first word in hashes, and the end
    starts: np.ndarray  # byte position of each word in the group's bytes
    ends: np.ndarray
    data: np.ndarray  # the group's bytes
    offsets: np.ndarray  # each text's first byte in data, and the end


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the position of each text; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def text_groups(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Texts in groups: (rows, the group's bytes, each text's first byte in them and the end)."""
    data, at = _text_bytes(texts)
    begin = 0
    while begin < len(at) - 1:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + GROUP_BYTES, "right")) - 1)
        yield slice(begin, end), data[at[begin]:at[end]], at[begin:end + 1] - at[begin]
        begin = end


class Stretches:
    """Hashes of any stretches of a sequence of 64-bit codes, from running sums."""

    def __init__(self, codes: np.ndarray):
        forward, self.inverse = _FORWARD, _INVERSE
        if len(codes) >= len(forward):
            forward, self.inverse = _powers(_STEP, len(codes) + 1), _powers(_BACK, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * forward[:len(codes)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Substrings(Stretches):
    """Hashes of any stretches of some bytes."""

    def __init__(self, data: np.ndarray):
        super().__init__(_BYTE_CODES[data])


def hash_words(texts: pa.Array, fold_case: bool = True, marks: bool = True,
               separators: bytes = b"") -> Iterator[Words]:
    """The words of all texts, a group of texts at a time, in order.

    `marks`: whether ASCII punctuation belongs to words. `separators` are
    further bytes that separate words.
    """
    blank = _BLANK if marks else _BLANK_OR_MARK
    if separators:
        blank = blank.copy()
        blank[list(separators)] = True
    for rows, data, offsets in text_groups(texts):
        yield _hash_group(rows, data, offsets, fold_case, blank)


def _hash_group(rows: slice, data: np.ndarray, offsets: np.ndarray, fold_case: bool,
                blank: np.ndarray) -> Words:
    inside = np.concatenate([~blank[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    cuts = offsets[1:-1]
    # A word never runs on from one text into the next.
    opens, closes = inside & ~before, before & ~inside
    cuts = cuts[inside[cuts] & before[cuts]]
    opens[cuts] = closes[cuts] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(rows, np.zeros(0, np.uint64), first, starts, ends, data, offsets)
    hashes = Substrings(_FOLDED[data] if fold_case else data).hashes(starts, ends)
    return Words(rows, hashes, first, starts, ends, data, offsets)
