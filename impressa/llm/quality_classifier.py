"""A quality score for documents from gradient-boosted trees over text statistics.

The trees are grown on histograms of a bounded sample of labelled documents.
They are complete binary trees, kept as three arrays, so numpy walks all trees
for a whole batch of documents one level at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents the trees are fitted on, at most; chosen by hashed key.
SAMPLE_ROWS = 20_000

FEATURES = (
    "log_words", "mean_word_length", "distinct_words", "commonest_word", "repeated_pairs",
    "log_lines", "distinct_lines", "closed_lines", "words_per_line", "letters", "capitals",
    "digits", "symbols", "commas", "full_stops", "exclamations", "bars", "beyond_ascii",
)

_CLOSED = re.compile(r"""[.!?:;…]["'”’»)\]]*\s*$""", re.M)
_CLASSES = {
    "capitals": range(65, 91), "small": range(97, 123), "digits": range(48, 58),
    "symbols": b"#*$%&<>@^~_=+{}[]\\/", "commas": b",;", "full_stops": b".?", "exclamations": b"!",
    "bars": b"|", "beyond_ascii": range(128, 256),
}
_MEMBERS = np.array([np.isin(np.arange(256), list(c)) for c in _CLASSES.values()], float)


def text_statistics(text: str | None) -> list[float]:
    """The FEATURES of one text; all are 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    raw = text.encode("utf-8", "surrogatepass")
    shares = _MEMBERS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    capitals, small, digits, symbols, commas, stops, exclamations, bars, beyond = shares.tolist()
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    counts = Counter(words)
    return [
        np.log1p(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        1 - len(set(zip(words, words[1:]))) / max(n - 1, 1), np.log1p(len(lines)),
        len(set(lines)) / len(lines), len(_CLOSED.findall(text)) / len(lines), n / len(lines),
        capitals + small + beyond, capitals, digits, symbols, commas, stops, exclamations, bars,
        beyond,
    ]


class BoostedTrees(NamedTuple):
    """Complete binary trees of one depth: node k's children are 2k+1 and 2k+2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); infinite where a node doesn't split
    value: np.ndarray  # (trees, leaves)
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.value))
        node = np.zeros((len(x), len(self.value)), np.int64)
        inner = self.feature.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.bias - self.value[trees, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, ridge: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Boost trees for the logistic loss of labels y (0 or 1) on rows of features x.

    Features are cut into `bins` ranges of about equal counts. Each level of a
    tree sums gradients and curvatures into one histogram per node and
    feature, and every node takes the cut of the largest gain. Without rows
    the result is a single leaf that scores 0.5.
    """
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if not len(y):
        return BoostedTrees(feature, threshold, value, bias)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    cuts = np.full((x.shape[1], bins), np.inf)
    for j, e in enumerate(edges):
        cuts[j, :len(e)] = e
    margin = np.full(len(y), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = (node - first) * bins
            sums = np.array([[np.bincount(cell + column, w, width * bins).reshape(width, bins)
                              for column in binned.T] for w in (slope, curve)])
            left = sums.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            gain = (left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)
                    - whole[0] ** 2 / (whole[1] + ridge))
            gain[(left[1] < least) | (right[1] < least) | np.isinf(cuts)[:, None]] = 0
            gain = gain.transpose(1, 0, 2).reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-9
            feature[t, first:first + width] = np.where(split, best // bins, 0)
            threshold[t, first:first + width] = np.where(
                split, cuts[best // bins, best % bins], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, curve, inner + 1) + ridge)
        margin += value[t][leaf]
    return BoostedTrees(feature, threshold, value, bias)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality",
                           sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on documents joined with labels (doc_id, 0 or 1) by doc_id.

    At most `sample_rows` labels are used, those whose hashed doc_id comes
    first; their statistics are all that reaches the driver. Labels that are
    NULL or have no document are left out.
    """
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "x"])

    # The sample has at most sample_rows small rows, so it may be broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("label", "text").mapInArrow(statistics, "label int, x array<double>").toArrow())
    x = np.array(rows["x"].to_pylist(), float).reshape(len(rows), len(FEATURES))
    y = rows["label"].to_numpy().astype(float)
    # Rows arrive in any order; sorted, they give the same trees each time.
    order = np.lexsort([*x.T, y])
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """One row per document: doc_id and score, the probability of label 1.

    Only the text counts. NULL and empty texts, and those of white space
    alone, share one score. Other columns are ignored, repeated rows stay.
    """
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t) for t in texts.to_pylist()], float)
        return pa.array(model.probability(x.reshape(len(texts), len(FEATURES))))

    return docs.select("doc_id", F.arrow_udf(score, "double")("text").alias("score"))
