"""Groups of documents linked by a high Jaccard similarity of their word n-grams.

Documents and their n-grams form a sparse 0/1 matrix; its product with its own
transpose counts the n-grams that two documents share. The product is taken in
blocks of rows that can hold links at all, and pairs whose overlap is below the
bound that their sizes set are dropped as the counts are summed.

Which rows can be linked follows from their sizes. Sets of a and b n-grams
with similarity t differ in at most d = (a + b)(1 - t)/(1 + t) n-grams. If all
possible n-grams are dealt into more than d parts by their hash, two linked
sets agree in one part at least. So rows meet only if they have a part in
common, and no link is lost.

A part with a single common n-gram, or none, says little. So there are parts to
spare: linked sets then agree in m parts, and each can leave out the m - 1 of
its parts that hold the fewest n-grams. One of those they agree in is left, for
equal parts have equal sizes and so the same place in the order. Two linked
sets that agree in empty parts alone both have more of these than there are
parts to spare; such sets are dealt out anew by another hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.llm.components import connected_components
from impressa.llm.packed_columns import binary, pack_by, pack_texts, unpack, unpack_texts
from impressa.llm.text_hashing import hash_words, mix

#: Bounds of a block of the matrix: rows, and n-grams in all rows together.
BLOCK_ROWS, BLOCK_NGRAMS = 4096, 1 << 21
#: Part values that a task groups at once before they are shuffled.
GROUPED_VALUES = 1 << 21
#: N-grams whose part values meet in one group; there are fewer values than n-grams.
VALUES_PER_PART = 1 << 21

#: How often sets with many empty parts are dealt out, until empty parts count too.
DEALS = 6

_ODD = np.uint64(0xD1342543DE82EF95)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed word n-grams of each text.

    A text of fewer words is one n-gram; one without words has none.
    """
    for words in hash_words(texts):
        first = words.first.tolist()
        for begin, end in zip(first, first[1:]):
            h = words.hashes[begin:end]
            grams = np.full(max(len(h) - n + 1, min(len(h), 1)), len(h) < n and len(h), np.uint64)
            for k in range(min(n, len(h))):
                grams = mix(grams * _ODD + h[k:k + len(grams)])
            yield np.unique(grams)


def _parts_for(differing: int) -> int:
    """Parts to deal sets into that differ in so many n-grams at most."""
    return differing + 2 + differing // 2


def part_counts(size: int, percent: int) -> list[int]:
    """Numbers of parts under which a set of this size meets all sets it may be linked with.

    The larger set of a pair decides, so a set also takes part under the
    numbers of those somewhat larger. Numbers come from a grid of steps of a
    quarter, so that these are few. Sets that can only be linked with equal ones
    need none.
    """
    def parts(larger: int) -> int:
        differing, step = 2 * larger * (100 - percent) // (100 + percent), 1
        while differing and step < _parts_for(differing):
            step += max(1, step // 4)
        return step

    most = parts(size * 100 // percent)
    steps, step = [], parts(size)
    while step <= most:
        steps.append(step)
        step += max(1, step // 4)
    return [s for s in steps if s > 1]


def _spare(parts: int) -> int:
    """In how many parts at least linked sets agree under this number of parts, less one."""
    differing = parts - 2
    while _parts_for(differing) > parts:
        differing -= 1
    return parts - differing - 1


def _part_values(grams: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit value for the content of each part of a set, without its smallest parts."""
    out = []
    for parts in part_counts(len(grams), percent):
        for deal in range(DEALS):
            dealt = mix(grams + np.uint64(deal))
            part = ((dealt >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(dealt[order], dtype=np.uint64)])
            cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            label = np.arange(parts, dtype=np.uint64) + np.uint64((parts << 32) + (deal << 60))
            values = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(label))
            sizes = np.diff(cuts)
            # Large parts first, equal sizes by value: the same order for every set.
            rank = (values >> np.uint64(8)) | ((255 - np.minimum(sizes, 255)).astype(np.uint64) << np.uint64(56))
            left = parts - _spare(parts)
            kept = np.argpartition(rank, left - 1)[:left]
            done = sizes[kept].all()
            out.append(values[kept if done or deal == DEALS - 1 else kept[sizes[kept] > 0]])
            if done:
                break
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _values_by_part(found: Iterator[tuple[int, np.ndarray]], percent: int,
                    parts: int) -> Iterator[pa.RecordBatch]:
    """A task's documents with the values of their parts, packed with those that go the same way.

    Of the equal sets that a task sees together, only the one of the lowest
    document is sent: the others are known to be linked with it.
    """
    lowest: dict[bytes, int] = {}
    values: dict[bytes, np.ndarray] = {}
    held = 0

    def packed() -> pa.RecordBatch:
        value = np.concatenate(list(values.values()))
        doc = np.repeat(np.array([lowest[s] for s in values], np.int64), [len(v) for v in values.values()])
        part, rows = zip(*pack_by(value % np.uint64(parts), value, doc))
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), binary(list(rows))], ["part", "packed"])

    for doc, grams in found:
        same = hashlib.blake2b(grams, digest_size=16).digest()
        if same in values:
            lowest[same] = min(doc, lowest[same])
        elif len(own := _part_values(grams, percent)):
            lowest[same], values[same] = doc, own
            held += len(own)
        if held >= GROUPED_VALUES:
            yield packed()
            lowest.clear()
            values.clear()
            held = 0
    if held:
        yield packed()


def _tied(part: pa.Table) -> pa.Table:
    """The pairs (document, lowest document with the same value) of all values that meet in a part."""
    value, doc = unpack(part.column("packed").to_pylist(), 2)
    order = np.lexsort([doc, value])
    value, doc = value[order], doc[order]
    new = np.append(True, value[1:] != value[:-1])[:len(value)]
    low = doc[new][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([doc, low], axis=1)[doc != low], axis=0)
    return pa.table({"doc_id": pa.array(pairs[:, 0]), "lowest": pa.array(pairs[:, 1])})


def meeting_groups(docs: DataFrame, percent: int, words: int, parts: int) -> DataFrame:
    """The groups in which sets meet that may be linked: doc_id, lowest.

    Two sets with a part value in common are both in the group of the lowest
    document that has this value. Groups aren't joined where they overlap, since
    chance agreements tie ever more unrelated texts together as a corpus grows.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((doc, grams) for batch in batches
                 for doc, grams in zip(batch.column("doc_id").to_pylist(),
                                       ngram_sets(batch.column("text"), words)))
        return _values_by_part(found, percent, parts)

    tied = (docs.where("doc_id IS NOT NULL").mapInArrow(deal, "part bigint, packed binary")
            .groupBy("part").applyInArrow(_tied, "doc_id bigint, lowest bigint").distinct().checkpoint())
    return tied.union(tied.select("lowest", "lowest").distinct())


def _linked(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            percent: int) -> list[tuple[int, int]]:
    """Links between the rows `left` and `right` of a block, one for each join of two groups.

    Row by row, the overlap counts with all other rows are summed over the
    documents in the row's columns. Rows that are linked already by way of
    others add no link of their own.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(grams := np.concatenate(sets), kind="stable")
    grams, row = grams[order], row[order]
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]), dtype=np.int32)
    begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
    columns = np.empty(len(order), np.int32)  # of each row's n-grams, row after row
    columns[order] = column
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    links = []
    for a in np.flatnonzero(left).tolist():
        own = columns[ends[a] - sizes[a]:ends[a]]
        begin, count = begins[own], begins[own + 1] - begins[own]
        shared = count > 1
        begin, count = begin[shared], count[shared]
        at = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        overlap = np.bincount(row[at], minlength=len(sets))
        union = sizes[a] + sizes - overlap
        hits = np.flatnonzero((100 * overlap >= percent * union) & right & (group != group[a]))
        for b in hits.tolist():
            if group[b] != group[a]:
                links.append((int(ids[a]), int(ids[b])))
                group[group == group[b]] = group[a]
    return links


def jaccard_components(docs: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked if the sets of their lower-cased (A-Z) word n-grams
    have 100 * intersection >= percent * union. `component_id` is the smallest
    doc_id that a document reaches by links, itself included. Documents
    without a word (NULL texts too) are linked with nothing. `doc_id` is an
    integer; rows without one get no component, rows that share one are one
    document for its links. Other columns are ignored and repeated rows stay.

    Equal sets are one row of the matrix. Rows that have a part in common meet in
    a group; a large group is split into blocks, each pair of blocks is
    multiplied on its own, and only enough links to connect its rows leave a
    task. So copies and near copies, however many, neither meet in one task nor
    multiply into pairs.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(g), hashlib.blake2b(g, digest_size=16).digest() if len(g) else None)
                     for g in ngram_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([d for _, d in found], pa.binary())], ["doc_id", "n_shingles", "same"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pack_texts(batch.column("text"))], ["doc_id", "packed"])

    def multiply(block: pa.Table) -> pa.Table:
        i, j = block["i"][0].as_py(), block["j"][0].as_py()
        own = block["own"].to_numpy()
        sets = list(ngram_sets(unpack_texts(block["packed"]), words))
        links = _linked(block["doc_id"].to_numpy(), sets, own == i, own == j, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([y for _, y in links], pa.int64())})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    measured = docs.mapInArrow(
        measure, "doc_id bigint, n_shingles bigint, same binary").checkpoint()
    known = measured.where("same IS NOT NULL AND doc_id IS NOT NULL")
    rows = known.groupBy("same").agg(F.min("doc_id").alias("doc_id"),
                                     F.first("n_shingles").alias("n_shingles"))

    parts = 1 + (known.agg(F.sum("n_shingles")).first()[0] or 0) // VALUES_PER_PART
    groups = meeting_groups(docs, percent, words, parts).join(rows.select("doc_id", "n_shingles"), "doc_id")
    blocks = groups.groupBy("lowest").agg(
        F.count(F.lit(1)).alias("rows"), F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_ROWS),
            F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    wanted = groups.join(blocks.where("rows > 1"), "lowest").select("doc_id", "lowest", "blocks")
    # A packed text takes less than half the space of its n-grams, which each block
    # finds again.
    packed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        pack, "doc_id bigint, packed binary")
    paired = (packed.join(wanted, "doc_id")
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
              .select("lowest", "i", "j", "own", "doc_id", "packed"))
    links = paired.groupBy("lowest", "i", "j").applyInArrow(multiply, "a bigint, b bigint")

    # Rows of equal sets are linked with the lowest of them.
    same = known.join(rows.select("same", F.col("doc_id").alias("lowest")), "same")
    components = connected_components(
        links.union(same.where("doc_id != lowest").select("doc_id", "lowest")))
    return (measured.select("doc_id", "n_shingles")
            .join(components.select(F.col("a").alias("doc_id"), "b"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("b", "doc_id").alias("component_id")))
