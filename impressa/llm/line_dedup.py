"""Removal of passages of lines that an earlier document already holds.

Every three consecutive lines of a document form a window, and all lines of a
shorter document form one. A window that
occurs more than once in the whole corpus stays where it occurs first (by
document, then by line) and is covered everywhere else; covered windows that
overlap merge into longer passages, and their lines are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.session import written

WINDOW_LINES = 3


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of each document: its 128-bit hash and its lines."""
    for batch in batches:
        rows, hashes, firsts, lasts = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            lines = [(i, x.strip()) for i, x in enumerate((text or "").split("\n"))]
            lines = [(i, x) for i, x in lines if x]
            for k in range(max(len(lines) - WINDOW_LINES + 1, min(len(lines), 1))):
                window = lines[k:k + WINDOW_LINES]
                joined = "\n".join(x for _, x in window)
                rows.append(row)
                hashes.append(hashlib.blake2b(joined.encode("utf-8", "surrogatepass"),
                                              digest_size=16).digest())
                firsts.append(window[0][0])
                lasts.append(window[-1][0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.binary()), batch.column("doc").take(pa.array(rows, pa.int64())),
             pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
            ["window", "doc", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the lines that its windows cover."""
    for batch in batches:
        texts, counts, removed, passages = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            lines = (text or "").split("\n")
            left, upto, merged, gone = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["first"]):
                if span["first"] > upto or not merged:
                    merged += 1
                left += lines[upto:span["first"]]
                gone += max(0, span["last"] + 1 - max(upto, span["first"]))
                upto = max(upto, span["last"] + 1)
            left += lines[upto:]
            texts.append(None if text is None else "\n".join(left))
            counts.append(len(lines) if text is not None else 0)
            removed.append(gone)
            passages.append(merged)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(passages, pa.int64())],
            ["doc_id", "text", "n_lines", "n_removed", "n_passages"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text, n_lines, n_removed, n_passages.

    Lines are compared without the white space around them; lines of white
    space alone are skipped when windows are formed, and go only inside a
    removed passage. A text of one or two lines goes only if an earlier text
    consists of the same lines. NULL, empty and blank texts stay as they are, and
    an empty table gives an empty one. An exact copy of an earlier document loses
    every line. Repeated rows (same doc_id and text) count as one document and
    are treated alike. Other columns are ignored.

    A window that millions of documents share is found by an aggregate that
    Spark combines on the map side. The repeated windows are written to the
    shared folder, since adaptive execution splits a skewed key only in a join
    with a stored table.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc = F.struct("doc_id", F.xxhash64("text").alias("of_text"))
    keyed = docs.select(doc.alias("doc"), "text")
    doc_type = f"struct<doc_id:{id_type},of_text:bigint>"
    windows = keyed.mapInArrow(_windows, f"window binary, doc {doc_type}, first int, last int")
    repeated = written(windows.groupBy("window")
                       .agg(F.min(F.struct("doc", "first")).alias("kept"),
                            F.max(F.struct("doc", "first")).alias("latest"))
                       .where(F.col("kept") < F.col("latest")).select("window", "kept"),
                       "repeated-lines")
    spans = (windows.join(repeated, "window")
             .where(F.struct("doc", "first") > F.col("kept"))
             .groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (keyed.join(spans, "doc", "left")
            .select("doc.doc_id", "text", "spans")
            .mapInArrow(_cut, f"doc_id {id_type}, text string, n_lines bigint, "
                              "n_removed bigint, n_passages bigint"))
