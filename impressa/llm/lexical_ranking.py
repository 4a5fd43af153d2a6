"""The documents that match each of some queries best, by a weighted count of common terms.

Only the terms of the queries matter, so every document shrinks to a bag: how
often each of these terms stands in it, and a discount for its length. Many
documents have equal bags. They form a class, which is scored once; its members
share the score and follow each other by doc_id. So only the classes with the
best scores, and of each only the first members, can be in a result.

The queries are taken in blocks of a bounded size. All documents are read twice
for each block: to count the terms, and to make and score the bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from impressa.llm.text_hashing import hash_words

#: Everything in ASCII that is neither a letter nor a digit separates terms.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

#: Bounds of a block of queries: how many, and the bytes of their texts.
BLOCK_ITEMS, BLOCK_BYTES = 2000, 4 << 20

#: Scores of this many classes and queries are summed at once.
SCORE_CELLS = 1 << 20


class Queries(NamedTuple):
    """The terms of a block of queries, and which queries hold each of them."""

    terms: np.ndarray  # sorted hashes
    first: np.ndarray  # where the queries of each term begin in `holders`, and the end
    holders: np.ndarray  # numbers of queries
    size: int  # number of queries

    @classmethod
    def of(cls, texts: list[str]) -> Queries:
        pairs = [np.zeros((2, 0), np.uint64)]
        for words in hash_words(pa.array(texts, pa.string()), separators=SEPARATORS):
            item = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)) + words.rows.start
            pairs.append(np.stack([words.hashes, item.astype(np.uint64)]))
        hashes, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
        terms, first = np.unique(hashes, return_index=True)
        return cls(terms, np.append(first, len(hashes)), item.astype(np.int64), len(texts))


def _bags(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, ...]]:
    """For groups of texts: their rows, terms in each text, and (text, term, occurrences) of the bags."""
    for words in hash_words(texts, separators=SEPARATORS):
        lengths = np.diff(words.first)
        term = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        hit = terms[term] == words.hashes
        key, occurrences = np.unique(
            np.repeat(np.arange(len(lengths)), lengths)[hit] * len(terms) + term[hit], return_counts=True)
        yield words.rows, lengths, key // len(terms), key % len(terms), occurrences


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents holding each term; as term -1 all documents with terms, as -2 all their terms."""
    held, documents, total = np.zeros(len(terms), np.int64), 0, 0
    for batch in batches:
        for _, lengths, _, term, _ in _bags(batch.column("text"), terms):
            held += np.bincount(term, minlength=len(terms))
            documents += np.count_nonzero(lengths)
            total += int(lengths.sum())
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(found, [-1, -2])), pa.array(np.append(held[found], [documents, total]))],
        ["term", "n"])


def _make_bags(batches: Iterator[pa.RecordBatch], terms: np.ndarray, documents: int,
               total: int) -> Iterator[pa.RecordBatch]:
    """Each document with a query's term: doc_id, length discount and its bag as bytes."""
    for batch in batches:
        for rows, lengths, text, term, occurrences in _bags(batch.column("text"), terms):
            found, begins = np.unique(text, return_index=True)
            pairs = np.stack([term, occurrences], axis=1).astype("<u4").tobytes()
            cuts = np.append(begins, len(text)) * 8
            # Python's integers, since the product outgrows 64 bits in large corpora.
            discount = [50 + 50 * n * documents // total for n in lengths[found].tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found + rows.start)), pa.array(discount, pa.int64()),
                 pa.array([pairs[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())],
                ["doc_id", "discount", "bag"])


def _score(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray,
           top: int) -> Iterator[pa.RecordBatch]:
    """The best classes of each query among a task's: query, score and the class's first doc_id.

    Sums of whole numbers below 2^53 are exact in doubles, in any order.
    """
    best = np.zeros((3, 0), np.int64)  # query, -score, first doc_id
    floor = np.ones(queries.size)  # lowest score that can still enter, by query
    step = max(1, SCORE_CELLS // queries.size)
    counts = np.diff(queries.first)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            bags = part.column("bag").to_pylist()
            pairs = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64)
            row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
            term, tf = pairs[:, 0], pairs[:, 1]
            discount = part.column("discount").to_numpy()[row]
            value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * discount))
            many = counts[term]
            holder = np.arange(many.sum()) + np.repeat(queries.first[term] - np.cumsum(many) + many, many)
            cell = np.repeat(row, many) * queries.size + queries.holders[holder]
            scores = np.bincount(cell, np.repeat(value, many), len(bags) * queries.size)
            scores = scores.reshape(len(bags), queries.size)
            doc, query = np.nonzero(scores >= floor)
            new = np.stack([query, -scores[doc, query].astype(np.int64), part.column("doc_id").to_numpy()[doc]])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((best[2], best[1], best[0]))]
            begins = np.searchsorted(best[0], np.arange(queries.size))
            place = np.arange(best.shape[1]) - begins[best[0]]
            best = best[:, place < top]
            last = place[place < top] == top - 1
            floor[best[0, last]] = -best[1, last]
    yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(-best[1]), pa.array(best[2])],
                                     ["query", "score", "first"])


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks, one row per item_id with all its texts."""
    rows = (items.where("item_id IS NOT NULL").groupBy("item_id")
            .agg(F.concat_ws(" ", F.collect_set("text")).alias("text")))
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked(docs: DataFrame, block: list[Row], id_type: str, top: int) -> DataFrame | None:
    queries = Queries.of([r["text"] for r in block])
    if not len(queries.terms):
        return None
    counted = dict(docs.select("text").mapInArrow(lambda b: _count_terms(b, queries.terms), "term bigint, n bigint")
                   .groupBy("term").agg(F.sum("n")).collect())
    documents, total = counted.get(-1, 0), counted.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counted.get(t, 0) + 1)))
                        for t in range(len(queries.terms))])
    bags = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(lambda b: _make_bags(b, queries.terms, documents, total),
                        "doc_id bigint, discount bigint, bag binary"))
    # Grouping compares the bags themselves, so members of a class are equal for certain.
    members = Window.partitionBy("discount", "bag").orderBy("doc_id")
    classes = (bags.withColumn("member", F.row_number().over(members)).where(F.col("member") <= top)
               .withColumn("first", F.first("doc_id").over(members)))
    scored = (classes.where("member = 1").select("doc_id", "discount", "bag")
              .mapInArrow(lambda b: _score(b, queries, weights, top), "query bigint, score bigint, first bigint"))
    order = [F.col("score").desc(), "first"]
    best = (scored.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("place") <= top))
    order[1] = "doc_id"
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)],
                                              f"query bigint, item_id {id_type}")
    return (best.join(classes.select("first", "doc_id"), "first")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The `top` best documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and all characters beyond ASCII, A-Z
    taken as a-z. A term that stands tf times in a document adds
    w * (10^9 tf div (1000 tf + 20 m)) to the score of each item that holds it.
    Its weight w falls with the number of documents that hold it, and m grows
    with the document's length. Documents without a common term aren't listed;
    of equal scores the lower doc_id comes first.

    `doc_id` is an integer. Texts that are NULL or have no terms match nothing.
    Rows without a doc_id count in the statistics, but can't be listed; rows
    that repeat a doc_id count and rank one by one. Rows of `items` with one
    item_id are one item with the terms of all; those without an item_id are
    left out. Empty tables give an empty result. Other columns are ignored.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found = [_ranked(docs, block, id_type, top) for block in _blocks(items)]
    found = [f for f in found if f is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found)
