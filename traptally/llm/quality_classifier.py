"""Document quality scores from histogram gradient-boosted trees over document statistics.

Spark computes the statistics of every text once. The trees are fitted on a
bounded sample of labelled rows and flattened into arrays, so that scoring a
batch is a few numpy lookups per tree level.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from traptally.llm.textblocks import in_small_batches

# Byte classes whose shares of a text are features.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line_break": b"\n",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "markup": b"<>{}[]|\\/=_~^`",
    "symbol": b"#*$%&@+",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = ("log_bytes", "log_words", "bytes_per_word", "distinct_words", "word_repeats", "distinct_lines", "longest_word",
            *BYTE_CLASSES)

_CLASS_OF_BYTE = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], np.float64)


def document_statistics(text: str | None) -> list[float]:
    """The :data:`FEATURES` of a whole text; a null text counts as empty."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, lines = text.split(), text.split("\n")
    n_bytes, n_words = max(len(data), 1), max(len(words), 1)
    shares = np.bincount(data, minlength=256) @ _CLASS_OF_BYTE / n_bytes
    repeats = sum(map(operator.eq, words, words[1:]))
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words, len(set(words)) / n_words, repeats / n_words,
            len(set(lines)) / len(lines), np.log1p(max(map(len, words), default=0)), *shares]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and an array ``statistics`` for each row's whole ``text``."""
    carried = in_small_batches(docs).select(*[c for c in keep if c != "statistics"], F.col("text").alias("_measured"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.asarray(document_statistics(text.as_py()), np.float32) for text in batch.column(batch.num_columns - 1)]
            flat = np.concatenate(found) if found else np.zeros(0, np.float32)
            offsets = np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=[*batch.schema.names[:-1], "statistics"])

    return carried.mapInArrow(measure, StructType([*carried.schema.fields[:-1], StructField("statistics", ArrayType(FloatType()))]))


@dataclass(frozen=True)
class BoostSettings:
    """``sample_rows`` bounds the labelled rows that the trees are fitted on."""

    sample_rows: int = 20_000
    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_weight: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays [tree, node]; the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        margin = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, settings: BoostSettings | None = None) -> BoostedTrees:
    """Fit trees to the log loss of labels ``y`` (0 or 1) with Newton steps on binned features.

    Without rows, or with one label only, the trees do nothing and every score
    is the smoothed share of label 1.
    """
    s = settings or BoostSettings()
    n, width = x.shape
    inner = 2**s.depth - 1
    feature = np.zeros((s.trees, inner), np.int64)
    threshold = np.full((s.trees, inner), np.inf)
    leaf = np.zeros((s.trees, inner + 1))
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        return BoostedTrees(feature, threshold, leaf, start)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, s.bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)])
    margin = np.full(n, start)
    for tree in range(s.trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for depth in range(s.depth):
            first, count = 2**depth - 1, 2**depth
            best = np.full(count, 1e-9)
            for f in range(width):
                at = (node - first) * s.bins + binned[f]
                g, h = (np.bincount(at, v, count * s.bins).reshape(count, s.bins).cumsum(axis=1) for v in (gradient, weight))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + s.l2) + rest_g**2 / (rest_h + s.l2) - g[:, -1:] ** 2 / (h[:, -1:] + s.l2)
                gain[(h < s.min_weight) | (rest_h < s.min_weight)] = 0
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(count), cut] > best
                best[better] = gain[np.arange(count), cut][better]
                feature[tree, first:first + count][better] = f
                threshold[tree, first:first + count][better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[tree, node]] > threshold[tree, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf[tree] = -s.rate * g / (h + s.l2)
        margin += leaf[tree, node - inner]
    return BoostedTrees(feature, threshold, leaf, start)


def fit_from_table(labelled: DataFrame, order: Column, settings: BoostSettings | None = None) -> BoostedTrees:
    """Fit trees to columns ``statistics`` and ``label``; a hash of ``order`` draws the bounded sample."""
    s = settings or BoostSettings()
    known = labelled.where(F.col("label").isin(0, 1)).select("statistics", "label", F.xxhash64(F.lit(3), order).alias("draw"))
    share = min(1.0, s.sample_rows / max(known.count(), 1))
    rows = known.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000).collect()
    rows.sort(key=lambda r: (r.draw, r.label))
    x = np.array([r.statistics for r in rows], np.float32).reshape(-1, len(FEATURES))
    return fit_boosted_trees(x, np.array([r.label for r in rows], np.float64), s)


def score_documents(measured: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Replace the column ``statistics`` by ``score``, the probability that a document is good."""
    kept = [c for c in measured.columns if c not in ("statistics", "score")]
    carried = measured.select(*kept, "statistics")
    shared = measured.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(len(kept)).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.score(x))], names=[*kept, "score"])

    return carried.mapInArrow(predict, StructType([*carried.schema.fields[:-1], StructField("score", DoubleType())]))
