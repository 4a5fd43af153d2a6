"""Columns of integers packed into one binary value, and packed texts.

Millions of small records (a hash and the place where it stands) are cheaper
to shuffle as a few long values than as a row each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """64-bit integer columns of one length as bytes.

    Bytes of one weight stand together, so that small or rising numbers cost
    only the bytes in which they differ.
    """
    planes = np.stack([c.view(np.int64) for c in columns]).view(np.uint8)
    planes = planes.reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(values: Iterable[bytes], columns: int) -> np.ndarray:
    """The rows of all packed values, as an array of `columns` int64 columns."""
    read = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(read.decompress(v), np.uint8).reshape(columns, 8, -1) for v in values]
    if not parts:
        return np.zeros((columns, 0), np.int64)
    planes = np.ascontiguousarray(np.concatenate(parts, axis=2).transpose(0, 2, 1))
    return planes.view(np.int64).reshape(columns, -1)


def pack_by(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The columns split by the values of `part`: (part, packed rows) each, order kept."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]):
        yield int(part[begin]), pack(*[c[order[begin:end]] for c in columns])


def binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def pack_texts(texts: pa.Array) -> pa.Array:
    """Each text compressed on its own."""
    write = zstandard.ZstdCompressor(level=3)
    return binary([write.compress(t or b"") for t in texts.cast(pa.binary()).to_pylist()])


def unpack_texts(packed: pa.ChunkedArray) -> pa.Array:
    """The texts that `pack_texts` compressed."""
    read = zstandard.ZstdDecompressor()
    return binary([read.decompress(t) for t in packed.to_pylist()]).view(pa.string())
