"""Packing of tokenized documents into training sequences, neighbours together.

A document's hashed word counts are projected to three dimensions. The point's
position on a Hilbert curve orders the documents, so those with a similar
vocabulary lie close to each other. Spark range-sorts the documents by that
key, and each partition is cut into sequences along the curve.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.text_hashing import hash_words

DIMENSIONS, BITS, FEATURES = 3, 10, 256
END_OF_DOCUMENT = 0
#: Words whose tokens a worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 1_000_000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (n, dimensions) below 2**bits.

    Skilling's method: undo the curve's rotations from the highest bit down,
    Gray-decode across dimensions, then interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def curve_positions(texts: pa.Array) -> pa.Array:
    """The Hilbert key of each text's projected word vector; texts without a word share one."""
    projection = np.random.default_rng(11).standard_normal((FEATURES, DIMENSIONS))
    keys = np.zeros(len(texts), np.int64)
    for words in hash_words(texts):
        n = len(words.first) - 1
        row = np.repeat(np.arange(n), np.diff(words.first))
        counts = np.bincount(row * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64),
                             minlength=n * FEATURES).reshape(n, FEATURES)
        vectors = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
        # Projected unit vectors lie mostly within +-2.
        cells = np.clip((vectors @ projection + 2) / 4, 0, 1 - 1e-9) * (1 << BITS)
        keys[words.rows] = hilbert_keys(cells.astype(np.int64))
    return pa.array(keys)


class DocumentTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, words remembered.

    A byte-level tokenizer never joins a word to the one before the single
    space between them, so most words need to be tokenized only once. Texts
    with other runs of white space, and texts for tokenizers of another kind,
    are tokenized whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not settings.get("normalizer"))
        self.words: dict[str, bytes | None] = {}
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)  # one character of a byte-level token is one byte

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Tokenize words, each after a space or line break, in one text, and part their ids by length."""
        plain = [w if w[0] == "\n" else " " + w for w in words
                 if w and not w[-1].isspace() and (w[0] == "\n" and not w[1].isspace() or not w[0].isspace())]
        self.words.update(dict.fromkeys(words))
        if not plain:
            return
        ids = np.array(self.tokenizer.encode_batch_fast(
            ["".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        lengths = np.fromiter((len(w.encode()) for w in plain), np.int64, len(plain))
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths)) + 1
        raw, begin = ids.tobytes(), 0
        for word, end in zip(plain, cuts.tolist()):
            self.words[word.removeprefix(" ")] = raw[4 * begin:4 * end]
            begin = end

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._whole(texts)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        # A line's first word is remembered with the line break before it.
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        # A set's difference with the keys would go through all remembered words.
        self._learn([w for w in set().union(*(s[1:] for s in split)) if w not in self.words])
        known = self.words.__getitem__
        out: list[bytes | None] = []
        for text, first, parts in zip(texts, self._whole([s[0] for s in split]), split):
            try:
                if parts[0][-1:].isspace() or (not parts[0] and len(parts) > 1):
                    raise TypeError
                out.append(first + b"".join(map(known, parts[1:])))
            except TypeError:  # a word is None: white space that isn't one single space
                out.append(None)
        odd = [i for i, x in enumerate(out) if x is None]
        for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
            out[i] = ids
        return out


@cache
def _tokenizer(path: str) -> DocumentTokenizer:
    return DocumentTokenizer(path)


def _lengths(total: int, most: int) -> Iterator[int]:
    """Sequence lengths for the tokens left at a partition's end: powers of two, largest first."""
    while total:
        length = min(most, 1 << (total.bit_length() - 1))
        yield length
        total -= length


def pack_along_curve(docs: DataFrame, tokenizer_file: str, length: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens.

    One row per piece: doc_id, start (in its document's ids), length, ids (its
    token ids, little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (in the sequence). A document's ids end with id 0; a NULL text
    counts as empty, so each row of `docs` has a token at least, repeated rows
    included. Other columns are ignored.

    Sequences run on from document to document, so all but the last few of a
    partition are full. The rest of a partition is parted into lengths that
    are powers of two, which need no padding either when `length` is one.

    Copies share a curve position, so ties are ranged on by doc_id and a hash
    of the text; a large group of copies spreads over partitions. `tokenizer_file` must
    exist on every executor.
    """
    position = F.arrow_udf(curve_positions, "bigint")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []  # pieces (doc_id, start, ids, doc_tokens) of the open sequence
        held = 0
        columns: list[list] = [[] for _ in range(7)]

        def close(parts: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, doc_tokens in parts:
                row = (doc_id, start, len(ids) // 4, ids, doc_tokens, sequence, offset)
                for column, value in zip(columns, row):
                    column.append(value)
                offset += len(ids) // 4
            sequence += 1

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    ids_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            for column in columns:
                column.clear()
            return out

        ids_type = pa.int64()
        for batch in batches:
            ids_type = batch.column("doc_id").type
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                different = list(dict.fromkeys(texts))  # copies stand side by side here
                ids_of = dict(zip(different, tokenizer.encode(different)))
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = ids_of[text] + END_OF_DOCUMENT.to_bytes(4, "little")
                    total, start = len(ids) // 4, 0
                    while start < total:
                        taken = min(length - held, total - start)
                        waiting.append((doc_id, start, ids[4 * start:4 * (start + taken)], total))
                        start, held = start + taken, held + taken
                        if held == length:
                            close(waiting)
                            waiting, held = [], 0
                yield rows()
        for size in _lengths(held, length):
            parts, left = [], size
            while left:
                doc_id, start, ids, total = waiting.pop(0)
                taken = min(left, len(ids) // 4)
                parts.append((doc_id, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    waiting.insert(0, (doc_id, start + taken, ids[4 * taken:], total))
                left -= taken
            close(parts)
        if columns[0]:
            yield rows()

    ordered = (docs.select("doc_id", "text", position("text").alias("_position"),
                           F.xxhash64("text").alias("_tie"))
               .repartitionByRange("_position", "doc_id", "_tie")
               .sortWithinPartitions("_position", "doc_id", "_tie"))
    return ordered.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
