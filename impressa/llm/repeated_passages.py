"""Removal of passages of words that an earlier document already holds.

The corpus is read as a de Bruijn graph: every twelve consecutive words are a
node, and a window of thirteen words is an edge between two nodes. An edge that
stands in several documents is repeated. Its source is its first place in an
earlier document. Along a path without branches the edges of a document and
their sources advance together, so these edges compact into one passage with
the coordinates of its source.

Four joins do this, over binary values that hold many places each:

1. Every window contains an anchor: the four of its words in a row with the
   lowest hash. Places of anchors meet by hash, to find those that several
   documents hold. No window around another anchor can be repeated.
2. The shared anchors go back to their documents, which send the edges around
   them; equal edges meet and get their source.
3. The edges with sources go back to their documents and compact into passages.

Edges meet by a 64-bit hash, and another 32 bits then confirm each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.packed_columns import binary, pack_by, unpack
from impressa.llm.text_hashing import hash_words, mix

WINDOW_WORDS, ANCHOR_WORDS = 13, 4
#: Texts are dealt into parts of about this many bytes.
PART_BYTES = 8 << 20

_PLACES = "part bigint, known boolean, places binary"
_STEP, _OTHER_STEP = np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5)


def _grams(words: np.ndarray, n: int, step: np.uint64 = _STEP) -> np.ndarray:
    """A hash of every n consecutive words."""
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        out = out * step + words[k:k + len(out)]
    return mix(out)


def _edges(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Of every window of the texts: its text, start, hash and check, its anchor's start and hash."""
    for words in hash_words(texts, fold_case=False):
        n = len(words.hashes) - window + 1
        if n <= 0:
            continue
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        grams = _grams(words.hashes, ANCHOR_WORDS)
        low, anchor = grams[:n], np.arange(n)
        for k in range(1, window - ANCHOR_WORDS + 1):
            less = grams[k:k + n] < low
            low, anchor = np.where(less, grams[k:k + n], low), np.where(less, np.arange(k, k + n), anchor)
        at = np.flatnonzero(text[:n] == text[window - 1:])
        first = words.first[text[at]]
        yield (text[at] + words.rows.start, at - first, _grams(words.hashes, window)[at],
               _grams(words.hashes, window, _OTHER_STEP)[at] >> np.uint64(32), anchor[at] - first, low[at])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of some sorted keys: where its equals begin, and where the last of them stands."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sizes = np.diff(np.append(begins, len(keys)))
    return np.repeat(begins, sizes), np.repeat(begins + sizes - 1, sizes)


def _by_hash(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(parts)).view(np.int64)


def _sent(known: bool, part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    rows = list(pack_by(part, *columns))
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in rows], pa.int64()), pa.array([known] * len(rows), pa.bool_()),
         binary([v for _, v in rows])], ["part", "known", "places"])


def _arrived(part: pa.Table, columns: int) -> tuple[pa.Table, np.ndarray]:
    """The rows of a part that are known already, and the places in all others."""
    known = part.column("known")
    return part.filter(known), unpack(part.filter(pc.invert(known)).column("places").to_pylist(), columns)


def _anchors(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Places of anchors (hash, document, start), to meet by hash.

    Of a batch's documents that share an anchor, only the first and the last
    send it; the others know already that it is shared. So an anchor that very
    many documents hold brings few places together.
    """
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for text, _, _, _, at, low in _edges(batch.column("text"), window):
            new = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[:len(at)]
            found.append(np.stack([low[new].view(np.int64), ids[text[new]], at[new]]))
        places = np.concatenate(found, axis=1)
        hashes, docs, at = places[:, np.lexsort((places[1], places[0]))]
        first, last = _groups(hashes)
        known = (docs != docs[first]) & (docs != docs[last])
        yield _sent(True, docs[known] % parts, docs[known], at[known])
        yield _sent(False, _by_hash(hashes[~known], parts), hashes[~known], docs[~known], at[~known])


def _shared_anchors(part: pa.Table, parts: int) -> pa.Table:
    """The places (document, start) of anchors that several documents hold, for their documents."""
    known, places = _arrived(part, 3)
    hashes, docs, at = places[:, np.lexsort((places[1], places[0]))]
    first, last = _groups(hashes)
    shared = docs[first] != docs[last]
    return pa.concat_tables([known, pa.Table.from_batches(
        [_sent(True, docs[shared] % parts, docs[shared], at[shared])])])


def _sourced(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that repeat one of an earlier document, as (document, start, source, its start).

    Also the edges (hash, check, document, start) of the first documents.
    """
    edges = edges[:, np.lexsort((edges[3], edges[2], edges[0]))]
    source = edges[:, _groups(edges[0])[0]]
    later = edges[2] != source[2]
    return (np.concatenate([edges[2:], source[2:]])[:, later & (edges[1] == source[1])],
            edges[:, ~later])


def _edges_at_anchors(texts: pa.Table, anchors: pa.Table, window: int, parts: int) -> pa.Table:
    """Edges around shared anchors, to meet by hash.

    Edges that repeat one of another document of the same part have their
    source already; only those of the first document go on.
    """
    shared = set(zip(*unpack(anchors.column("places").to_pylist(), 2).tolist()))
    texts = texts.filter(pc.is_valid(texts.column("doc_id")))
    ids = texts.column("doc_id").to_numpy()
    found = [np.zeros((4, 0), np.int64)]
    for text, start, hashes, check, anchor, _ in _edges(texts.column("text"), window):
        docs = ids[text]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (docs[1:] != docs[:-1]))[:len(docs)]
        hit = [place in shared for place in zip(docs[new].tolist(), anchor[new].tolist())]
        hit = np.array(hit, bool)[np.cumsum(new) - 1]
        found.append(np.stack([hashes.view(np.int64), check.view(np.int64), docs, start])[:, hit])
    repeated, first = _sourced(np.concatenate(found, axis=1))
    return pa.Table.from_batches([_sent(True, repeated[0] % parts, *repeated),
                                  _sent(False, _by_hash(first[0], parts), *first)])


def _repeated_edges(part: pa.Table, parts: int) -> pa.Table:
    """The edges of a part with their sources, for their documents."""
    known, edges = _arrived(part, 4)
    repeated, _ = _sourced(edges)
    return pa.concat_tables([known, pa.Table.from_batches([_sent(True, repeated[0] % parts, *repeated)])])


def _paths(edges: np.ndarray, window: int) -> np.ndarray:
    """Passages (document, start, words, source, its start) of edges that advance with their sources."""
    edges = edges[:, np.lexsort((edges[3], edges[2], edges[1], edges[0]))]
    step = np.diff(edges, axis=1)
    edges = edges[:, np.append(True, step[:2].any(axis=0))[:edges.shape[1]]]
    step = np.diff(edges, axis=1)
    on = (step[0] == 0) & (step[1] == 1) & (step[2] == 0) & (step[3] == 1)
    begins = np.flatnonzero(np.append(True, ~on)[:edges.shape[1]])
    words = np.diff(np.append(begins, edges.shape[1])) + window - 1
    return np.stack([edges[0, begins], edges[1, begins], words, edges[2, begins], edges[3, begins]])


def _without_passages(texts: pa.Table, edges: pa.Table, window: int) -> pa.Table:
    """Each text of a part without the passages that its edges form."""
    paths = _paths(unpack(edges.column("places").to_pylist(), 4), window)
    ids = texts.column("doc_id").to_pylist()
    bounds = np.searchsorted(paths[0], [i or 0 for i in ids]), np.searchsorted(paths[0], [i or 0 for i in ids], "right")
    rows = []
    for doc, text, begin, end in zip(ids, texts.column("text").cast(pa.binary()).to_pylist(),
                                     *(b.tolist() for b in bounds)):
        words = (text or b"").split()
        passages = [] if doc is None else paths[1:, begin:end].T.tolist()
        stay = np.ones(len(words), bool)
        for start, n, _, _ in passages:
            stay[start:start + n] = False
        kept = None if text is None else b" ".join(compress(words, stay.tolist()))
        rows.append((doc, len(words), len(words) - int(stay.sum()), kept, passages))
    doc, total, removed, kept, passages = zip(*rows) if rows else [()] * 5
    place = pa.struct([(name, pa.int64()) for name in ("start", "words", "source", "source_start")])
    passages = [[dict(zip(("start", "words", "source", "source_start"), p)) for p in found]
                for found in passages]
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "n_words": pa.array(total, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                     "passages": pa.array(passages, pa.list_(place))})


def _parts(docs: DataFrame) -> int:
    """How many parts the texts make. A prime number, so that ids in steps spread over all."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return next(n for n in count(size // PART_BYTES + 2)
                if all(n % d for d in range(2, isqrt(n) + 1)))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_removed, kept, passages.

    Words are what stands between white space. A word goes if a window of
    `window` words around it also stands in a document with a smaller doc_id;
    `kept` joins the other words by single spaces. `passages` lists what was
    found as (start, words, source, source_start), counted in words: `source`
    is an earlier document with the same words from `source_start` on.
    Passages can overlap.

    `doc_id` is an integer. A NULL text has no words and stays NULL; an empty
    table gives an empty one. Texts of fewer words than a window, and rows
    without a doc_id, stay whole. Rows that repeat a doc_id are one document and
    don't remove each other's words. Other columns are ignored. A long text
    is one row of its part, whatever its length.
    """
    parts = _parts(docs)
    texts = docs.select(
        F.pmod(F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")), F.lit(parts)).alias("part"),
        F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    by_part = texts.groupBy("part")
    anchors = (texts.where("doc_id IS NOT NULL").select("doc_id", "text")
               .mapInArrow(lambda rows: _anchors(rows, window, parts), _PLACES)
               .groupBy("part").applyInArrow(lambda part: _shared_anchors(part, parts), _PLACES))
    edges = (by_part.cogroup(anchors.groupBy("part"))
             .applyInArrow(lambda t, a: _edges_at_anchors(t, a, window, parts), _PLACES)
             .groupBy("part").applyInArrow(lambda part: _repeated_edges(part, parts), _PLACES))
    return by_part.cogroup(edges.groupBy("part")).applyInArrow(
        lambda t, e: _without_passages(t, e, window),
        "doc_id bigint, n_words bigint, n_removed bigint, kept string, "
        "passages array<struct<start:bigint,words:bigint,source:bigint,source_start:bigint>>")
