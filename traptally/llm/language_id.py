"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weighted counts of hashed 1- to 3-character n-grams. The
document frequencies come from every document that may be learned from; the
weights are fitted with follow-the-regularised-leader steps and elastic-net
penalties on a bounded sample, then one temperature is calibrated on sample rows
that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from traptally.llm.textblocks import in_small_batches

UNDETERMINED = "und"
BUCKET_BITS = 15
CHUNK_CHARS = 1 << 18


@dataclass(frozen=True)
class FitSettings:
    """``sample_rows`` bounds the labelled documents that the weights are fitted on, spread evenly over languages."""

    sample_rows: int = 6000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-3
    l2: float = 1e-4
    calibration_share: float = 0.2


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Maps every code point to its lower-case letter, and all that is no letter to a space."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-gram buckets of a text and their counts; both are empty if it has no letter."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    lettered = False
    shift = np.uint32(32 - BUCKET_BITS)
    text = text or ""
    for start in range(0, len(text), CHUNK_CHARS):
        # two characters of overlap, so that no trigram is lost between chunks
        part = text[max(0, start - 2):start + CHUNK_CHARS]
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        lettered = lettered or bool((codes != 32).any())
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
        grams = np.concatenate([one[codes != 32], two * np.uint32(0x2C1B3C6D), three * np.uint32(0x297A2D39)])
        counts += np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1) >> shift, minlength=len(counts))
    if not lettered:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _vector(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[buckets]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many documents have letters, and how many hold each n-gram bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                buckets, _ = ngram_counts(text.as_py())
                seen[buckets] += 1
                seen[-1] += len(buckets) > 0
        found = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": found.astype(np.int32), "docs": seen[found]})

    totals = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    found = in_small_batches(docs).select("text").mapInArrow(count, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    for row in found.collect():  # one row for each bucket at most
        totals[row.bucket] = row.docs
    return int(totals[-1]), totals[:-1]


def _sample(docs: DataFrame, order: Column, settings: FitSettings) -> list:
    """About ``sample_rows`` labelled rows as n-gram counts, evenly over languages, chosen by a hash."""
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = settings.sample_rows / len(sizes)
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))])
    draw = F.pmod(F.xxhash64(F.lit(11), order), F.lit(1_000_000)) / 1_000_000.0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({
                "lang": batch.column("lang"), "draw": batch.column("draw"),
                "buckets": pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                "counts": pa.array([np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for _, x in found], pa.binary())})

    chosen = labelled.withColumn("draw", F.pmod(F.xxhash64(F.lit(13), order), F.lit(1_000_000)) / 1_000_000.0).where(
        draw < parts[F.col("lang")]).select("text", "lang", "draw")
    rows = chosen.mapInArrow(count, "lang string, draw double, buckets binary, counts binary").collect()
    return sorted((r for r in rows if len(r.buckets)), key=lambda r: (r.draw, r.lang, bytes(r.buckets)))


def _follow_the_leader(rows: list, labels: np.ndarray, n_labels: int, settings: FitSettings) -> tuple[np.ndarray, np.ndarray]:
    """Per-coordinate FTRL-proximal steps on the softmax loss; the last row holds the unpenalised bias."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros((size, n_labels)), np.zeros((size, n_labels))

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size - 1, 0.0, settings.l1)[:, None]
        step = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(np.abs(z[at]) > penalty, (np.sign(z[at]) * penalty - z[at]) / step, 0.0)

    for _ in range(settings.epochs):
        for (buckets, values), label in zip(rows, labels, strict=True):
            at, x = np.append(buckets, size - 1), np.append(values, 1.0)
            w = weights(at)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            gradient = x[:, None] * p
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = squared
    fitted = weights(np.arange(size))
    return fitted[:-1].astype(np.float32), fitted[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The softmax temperature with the least log loss on the calibration rows."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    losses = []
    for t in tried:
        scaled = logits / t
        top = scaled.max(axis=1)
        losses.append(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]))
    return float(tried[int(np.argmin(losses))])


def fit_language_model(docs: DataFrame, order: Column | None = None, settings: FitSettings | None = None) -> LanguageModel:
    """Learn a model from the columns ``text`` and ``lang`` of ``docs``.

    All documents count towards the document frequencies. ``order`` is a column
    whose hash draws the bounded training sample (by default the text). Rows
    without a language or without letters teach nothing; if there are no others,
    the model answers ``und`` for every text.
    """
    settings = settings or FitSettings()
    order = F.col("text") if order is None else order
    total, frequency = _document_frequencies(docs)
    rows = _sample(docs, order, settings)
    languages = tuple(sorted({r.lang for r in rows}))
    idf = np.log((1 + total) / (1 + frequency)) + 1
    if not languages:
        return LanguageModel((), idf, np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0)
    labels = np.array([languages.index(r.lang) for r in rows])
    vectors = []
    for r in rows:
        buckets = np.frombuffer(r.buckets, np.int32)
        vectors.append((buckets, _vector(buckets, np.frombuffer(r.counts, np.int32), idf)))
    held = np.random.default_rng(5).random(len(rows)) < settings.calibration_share
    seen = [v for v, out in zip(vectors, held, strict=True) if not out]
    weights, bias = _follow_the_leader(seen, labels[~held], len(languages), settings)
    logits = np.array([v @ weights[b] + bias for (b, v), out in zip(vectors, held, strict=True) if out]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, bias, _temperature(logits, labels[held]))


def predict_language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of a whole text and its calibrated probability; ``und`` and 0 without letters."""
    buckets, counts = ngram_counts(text)
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0
    logits = (_vector(buckets, counts, model.idf) @ model.weights[buckets] + model.bias) / model.temperature
    best = int(np.argmax(logits))
    return model.languages[best], float(1 / np.exp(logits - logits[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, judged by its whole ``text`` alone.

    ``keep`` names the columns to pass through (by default all; naming fewer
    saves sending texts back). Input columns called ``lang_pred`` or ``score``
    are replaced. A null or empty text, or one without letters, gets ``und`` and 0.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    carried = in_small_batches(docs).select(*kept, F.col("text").alias("_judged"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict_language(shared.value, text.as_py()) for text in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*kept, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return carried.mapInArrow(predict, StructType([*carried.schema.fields[:-1], *added]))
