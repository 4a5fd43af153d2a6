"""Runs: stretches of a text in which the same words come round again and again.

Squares (a word sequence twice in a row) are caught as the text grows. Every
completed block of 1, 2, 4, ... words gets a catcher. With each appended word
the text's latest words are compared with the blocks that lie one possible
period back; an equal stretch shows a square around the block, and extending it
both ways gives the whole run. A block of s words catches the periods from 2s-1
to 4s-2: whatever has such a period holds a whole block in its first round, and
after that distance the catcher is done, so a few catchers per block size are
active at a time.

The comparisons of all words of many texts are made at once, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from impressa.llm.text_hashing import Stretches, hash_words, mix

MIN_WORDS = 12


def _common(stretches: Stretches, left: np.ndarray, right: np.ndarray, limit: np.ndarray,
            back: bool) -> np.ndarray:
    """How many words from `left` and `right` on (or before them) are equal, up to `limit`."""
    low, high = np.zeros_like(limit), limit
    while (low < high).any():
        middle = (low + high + 1) // 2
        a, b = (left - middle, right - middle) if back else (left, right)
        same = stretches.hashes(a, a + middle) == stretches.hashes(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _caught(stretches: Stretches, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares caught by blocks of `size` words: the block's start and the period."""
    at = np.arange(n - size + 1)
    hashes = stretches.hashes(at, at + size)
    blocks = at[:max(len(at) - (2 * size - 1), 0):size]
    # Distances beyond the end of the text meet a value that no block has.
    padded = np.concatenate([hashes, np.zeros(4 * size, np.uint64)])
    later = np.lib.stride_tricks.sliding_window_view(padded, 2 * size)[2 * size - 1::size]
    block, distance = np.nonzero(later[:len(blocks)] == hashes[blocks, None])
    period = distance + 2 * size - 1
    inside = blocks[block] + period + size <= n
    return blocks[block[inside]], period[inside]


def find_runs(words: np.ndarray, longest: int, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence of word hashes: rows of start, end, smallest period.

    A run has its period at least twice and `least` words at least, and no
    neighbouring word continues it. `longest` bounds the length of a run.
    """
    n, stretches = len(words), Stretches(words)
    found = np.zeros((0, 3), np.int64)
    within = np.full(n, -1)  # the run found so far that reaches furthest from each word
    size = 1
    while 2 * (2 * size - 1) <= longest:
        block, period = _caught(stretches, n, size)
        # A run that is known already catches the multiples of its period too.
        run = within[block]
        if len(found):
            known = (run >= 0) & (found[run, 1] >= block + period + size) & (period % found[run, 2] == 0)
            block, period = block[~known], period[~known]
        after = _common(stretches, block, block + period, n - block - period, back=False)
        before = _common(stretches, block, block + period, block, back=True)
        start, end = block - before, block + period + after
        whole = end - start >= np.maximum(least, 2 * period)
        new = np.unique(np.stack([start, end, period], axis=1)[whole], axis=0)
        found = np.concatenate([found, new])
        for number, (a, b, _) in enumerate(new.tolist(), len(found) - len(new)):
            part = within[a:b]
            part[(part < 0) | (found[part, 1] < b)] = number
        size *= 2
    # Sorted by period last: the first of equal stretches has the smallest one.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]
    return found[first]


def _runs_of_texts(texts: pa.Array, least: int) -> Iterator[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start and period."""
    for words in hash_words(texts, fold_case=False):
        sizes = np.diff(words.first)
        # A word of its own ends every text, so that no run goes beyond it.
        ends = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64) << np.uint64(32))
        runs = find_runs(np.insert(words.hashes, words.first[1:], ends), int(sizes.max(initial=0)), least)
        begins = words.first[:-1] + np.arange(len(sizes))
        text = np.searchsorted(begins, runs[:, 0], "right") - 1
        runs[:, 1] -= runs[:, 0]
        runs[:, 0] -= begins[text]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0], text))]
        cuts = np.searchsorted(np.sort(text), np.arange(len(sizes) + 1)).tolist()
        rows = runs.tolist()
        yield from (rows[a:b] for a, b in zip(cuts, cuts[1:]))


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        texts = batch.column("text")
        counts, collapsed, runs = [], [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), _runs_of_texts(texts, least)):
            words = (text or b"").split()
            counts.append(len(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            if found:
                stay = np.ones(len(words), bool)
                for start, length, period in found:
                    stay[start + period:start + length] = False
                words = compress(words, stay.tolist())
            collapsed.append(None if text is None else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run_type)),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, runs, collapsed.

    Words are what stands between white space. `runs` lists every run of
    `least` words or more as (start, length, period), counted in words, by start
    and period. `collapsed` keeps one round of each run: it joins the words that
    no run repeats by single spaces.

    A NULL text has no runs and stays NULL; a text without words gives an empty
    one; an empty table gives an empty table. Rows are judged one by one, so
    repeated rows and rows without a doc_id are treated like all others. Other
    columns are ignored. Nothing is shuffled; a long text takes time in
    proportion to its length and the logarithm of it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _collapse(batches, least),
        f"doc_id {id_type}, n_words bigint, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
