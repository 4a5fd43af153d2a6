"""Finds benchmark passages in documents, reworded ones included.

Latent semantic retrieval proposes places and exact checks decide. Passages of
text are TF-IDF vectors over hashed words; a randomised singular value
decomposition, whose products Spark sums over partitions, gives a space of few
dimensions. Windows of every document are compared with the benchmark items
there by cosine. Each near window is then aligned with its item by their
longest common subsequence of words, and for partial matches the item's answer
must be present too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.text_hashing import Words, hash_words

BUCKETS, DIMENSIONS, PASSAGE_WORDS = 1 << 14, 64, 32
#: Benchmark items compared at once; more are taken in blocks.
ITEMS_AT_ONCE = 5_000
#: Windows are built of blocks of so many words. Each number of blocks is made
#: of two smaller ones.
BLOCK = 3
WINDOW_BLOCKS = {1: None, 2: (1, 1), 3: (2, 1), 4: (2, 2), 6: (3, 3), 8: (4, 4), 12: (6, 6),
                 16: (8, 8)}
LONGEST = BLOCK * max(WINDOW_BLOCKS)
#: Word classes by which a place is first tested for an item's words.
CLASSES = 1024


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _random_matrix() -> np.ndarray:
    return np.random.default_rng(3).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def sum_groups(matrix: np.ndarray, rows: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """For each group of `rows`, which begin at `begins`, the sum of these rows of `matrix`.

    Groups are filled up with a row of zeros to stretches of `width` rows, and these are added
    side by side, which is several times faster than summing group by group.
    """
    sizes = np.diff(begins, append=len(rows))
    stretches = -(-sizes // width)
    first = np.cumsum(stretches) - stretches
    padded = np.full(int(stretches.sum()) * width, len(matrix))
    padded[np.arange(len(rows)) + np.repeat(first * width - begins, sizes)] = rows
    padded = np.ascontiguousarray(padded.reshape(-1, width).T)
    matrix = np.vstack([matrix, np.zeros((1, matrix.shape[1]), matrix.dtype)])
    total = matrix[padded[0]]
    taken = np.empty_like(total)
    for places in padded[1:]:
        np.take(matrix, places, axis=0, out=taken, mode="clip")
        total += taken
    return total if len(total) == len(begins) else np.add.reduceat(total, first, axis=0)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket's words occur in a task's texts, and T'TR for its passages.

    T holds the word counts of passages and R is the random matrix. The row after
    the last bucket has the number of passages.
    """
    random = _random_matrix()
    counts, total = np.zeros(BUCKETS + 1, np.int64), np.zeros((BUCKETS + 1, DIMENSIONS))
    for batch in batches:
        for words in hash_words(batch.column("text"), marks=False):
            if not len(words.hashes):
                continue
            bucket = _buckets(words.hashes)
            place = np.arange(len(bucket)) - np.repeat(words.first[:-1], np.diff(words.first))
            begins = np.flatnonzero(place % PASSAGE_WORDS == 0)
            passage = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(bucket)))
            product = sum_groups(random, bucket, begins, PASSAGE_WORDS)
            order = np.argsort(bucket.astype(np.uint16), kind="stable")
            new = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            total[bucket[order[new]]] += sum_groups(product, passage[order], new, 16)
            counts[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
            counts[BUCKETS] += len(begins)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS + 1)), pa.array(counts), *(pa.array(c.astype(np.float32)) for c in total.T)],
        ["bucket", "n", *(f"c{i}" for i in range(DIMENSIONS))])


def fit_latent_space(docs: DataFrame) -> np.ndarray:
    """The latent vector of each word bucket, weighted by its rarity, (BUCKETS, dimensions).

    With T the word counts of passages, W the diagonal of inverse frequencies
    and R random, W T'T R spans the main right singular directions of the
    TF-IDF matrix A = TW, since it equals A'A times another random matrix.
    Nystrom's formula turns it into singular vectors and values. Directions
    are scaled to equal variance, so that common words don't drown the rest.
    All passages of all documents are in T.
    """
    columns = [f"c{i}" for i in range(DIMENSIONS)]
    summed = (docs.select("text")
              .mapInArrow(_sketch, "bucket bigint, n bigint, " + ", ".join(f"{c} float" for c in columns))
              .groupBy("bucket").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).toArrow())
    counts, sketch = np.zeros(BUCKETS + 1), np.zeros((BUCKETS + 1, DIMENSIONS))
    counts[summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    sketch[summed["bucket"].to_numpy()] = np.stack(
        [summed[c].to_numpy() for c in columns], axis=1).reshape(-1, DIMENSIONS)
    sketch = sketch[:BUCKETS]
    rarity = np.log1p(counts[BUCKETS] / (1 + counts[:BUCKETS]))

    core = _random_matrix().T.astype(float) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    held = values > max(values[-1], 0) * 1e-9
    if not held.any():
        return np.zeros((BUCKETS, 1), np.float32)
    directions, scale, _ = np.linalg.svd(
        rarity[:, None] * sketch @ (vectors[:, held] / np.sqrt(values[held])), full_matrices=False)
    solid = scale > scale[0] * 1e-6
    return (rarity[:, None] * directions[:, solid] / scale[solid]).astype(np.float32)


class _Item(NamedTuple):
    item_id: object
    size: int
    masks: dict[int, int]  # of each word, its positions in the item as bits
    answer: list[int]
    places: np.ndarray  # of each word class, up to 64 stretches of the item that hold it, as bits


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of words and an item given by its masks."""
    ones = row = (1 << length) - 1
    for word in words:
        mask = masks.get(word)
        if mask:
            met = row & mask
            row = ((row + met) | (row - met)) & ones
    return length - row.bit_count()


class _Searcher:
    """Compares windows of texts with a block of benchmark items."""

    def __init__(self, items: list[tuple], latent: np.ndarray, cosine: float, coverage: float,
                 partial: float, answer_words: int):
        self.latent, self.cosine, self.coverage, self.partial = latent, cosine, coverage, partial
        self.items: list[_Item] = []
        queries: dict[int, list[tuple[int, np.ndarray]]] = {}
        texts = pa.array([t for _, t in items], pa.string())
        for words in hash_words(texts, marks=False):
            for k, (begin, end) in enumerate(zip(words.first, words.first[1:])):
                hashes = words.hashes[begin:end]
                if not len(hashes):
                    continue
                masks: dict[int, int] = {}
                for i, h in enumerate(hashes.tolist()):
                    masks[h] = masks.get(h, 0) | 1 << i
                places = np.zeros(CLASSES, np.uint64)
                stretch = np.arange(len(hashes)) // -(-len(hashes) // 64)
                np.bitwise_or.at(places, hashes % np.uint64(CLASSES),
                                 np.uint64(1) << stretch.astype(np.uint64))
                self.items.append(_Item(items[words.rows.start + k][0], len(hashes), masks,
                                        hashes[-answer_words:].tolist(), places))
                blocks = max((b for b in WINDOW_BLOCKS if b * BLOCK <= len(hashes)), default=1)
                size = min(blocks * BLOCK, len(hashes))
                # A long item is looked for by each of its parts.
                spare = (len(hashes) % size) // 2
                for at in range(spare, len(hashes) - size + 1, size):
                    vector = latent[_buckets(hashes[at:at + size])].sum(axis=0)
                    queries.setdefault(blocks, []).append((len(self.items) - 1, vector))
        self.queries = {}
        for blocks, found in queries.items():
            vectors = np.stack([v for _, v in found])
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            self.queries[blocks] = (np.array([i for i, _ in found]),
                                    vectors / np.maximum(norms, 1e-12))

    def near(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each item: (item, middle words of the windows near it, their cosines)."""
        bucket = _buckets(np.concatenate([hashes, np.zeros(-len(hashes) % BLOCK, np.uint64)]))
        sums = {1: sum(self.latent[bucket[i::BLOCK]] for i in range(BLOCK))}
        for blocks, parts in WINDOW_BLOCKS.items():
            if parts and len(sums[parts[0]]) > parts[0]:
                left, right = sums[parts[0]], sums[parts[1]]
                n = len(right) - parts[0]
                sums[blocks] = left[:n] + right[parts[0]:]
            elif parts:  # all words together are fewer than the window
                sums[blocks] = sums[parts[0]]
        for blocks, (items, vectors) in self.queries.items():
            step = max(1, blocks // 4)
            windows = sums[blocks][::step]
            length = np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-12)
            scores = vectors @ windows.T
            which, at = np.nonzero(scores >= self.cosine * length)
            middle = np.minimum(at * step * BLOCK + blocks * BLOCK // 2, len(hashes) - 1)
            ends = np.append(np.flatnonzero(np.diff(which)) + 1, len(which)) if len(which) else []
            begin = 0
            for end in ends:
                found = slice(begin, end)
                yield (int(items[which[begin]]), middle[found],
                       scores[which[found], at[found]] / length[at[found]])
                begin = end

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """(row, item_id, coverage, has_answer, cosine, passage) of each row's leaked items."""
        for words in hash_words(texts, marks=False):
            if not len(words.hashes) or not self.items:
                continue
            best: dict[tuple[int, int], tuple] = {}
            classes = (words.hashes % np.uint64(CLASSES)).astype(np.int64)
            for k, middle, cosine in self.near(words.hashes):
                item = self.items[k]
                # Most windows lack too many of the item's words to be aligned.
                around = np.clip(middle[:, None] + np.arange(-item.size, item.size + 1),
                                 0, len(classes) - 1)
                held = np.bitwise_count(np.bitwise_or.reduce(item.places[classes[around]], axis=1))
                hopeful = held * -(-item.size // 64) >= self.partial * item.size
                for at, score in zip(middle[hopeful].tolist(), cosine[hopeful].tolist()):
                    row = int(np.searchsorted(words.first, at, "right")) - 1
                    self._align(words, row, at, k, score, best)
            for (row, k), found in sorted(best.items()):
                yield words.rows.start + row, self.items[k].item_id, *found

    def _align(self, words: Words, row: int, middle: int, k: int, cosine: float,
               best: dict[tuple[int, int], tuple]) -> None:
        """Note an item's match around a word of a row, if it is a leak and the row's best."""
        item = self.items[k]
        begin = max(int(words.first[row]), middle - item.size)
        near = words.hashes[begin:min(int(words.first[row + 1]), middle + item.size + 1)].tolist()
        share = common_subsequence(item.masks, item.size, near) / item.size
        if share < self.partial or share <= best.get((row, k), (0,))[0]:
            return
        n = len(item.answer)
        answer = any(near[i:i + n] == item.answer for i in range(len(near) - n + 1))
        if share >= self.coverage or answer:
            inside = [i for i, h in enumerate(near, begin) if h in item.masks]
            passage = words.data[words.starts[inside[0]]:words.ends[inside[-1]]].tobytes()
            best[row, k] = (share, answer, cosine, passage.decode("utf-8", "replace"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.6, coverage: float = 0.8,
               partial: float = 0.6, answer_words: int = 4) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Columns: doc_id, item_id, coverage (share of the item's words found in
    order), has_answer, cosine and passage (the place in the document). An item
    counts as leaked at `coverage`, or at `partial` coverage if its last
    `answer_words` words, where benchmarks put the answer, stand there
    together. Case (A-Z) and ASCII punctuation don't matter. Clean documents,
    and NULL or empty texts and items, give no row; of an item's places in a
    document the best one is given. Other columns are ignored and repeated
    rows each give theirs.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    spark = docs.sparkSession
    latent = spark.sparkContext.broadcast(fit_latent_space(docs))
    asked = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = max(1, -(-asked.count() // ITEMS_AT_ONCE))

    def searched(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in rows.orderBy("item_id", "text").collect()]

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = _Searcher(items, latent.value, cosine, coverage, partial, answer_words)
            for batch in batches:
                columns = list(zip(*searcher.search(batch.column("text")))) or [()] * 6
                rows = pa.array(columns[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), pa.array(columns[1], item_kind),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.bool_()),
                     pa.array(columns[4], pa.float64()), pa.array(columns[5], pa.string())],
                    ["doc_id", "item_id", "coverage", "has_answer", "cosine", "passage"])

        return docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {id_type}, item_id {item_type}, coverage double, has_answer boolean, "
                    "cosine double, passage string")

    item_kind = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type
    found = searched(0)
    for block in range(1, blocks):
        found = found.union(searched(block))
    return found
