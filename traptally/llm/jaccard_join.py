"""Documents whose sets of word shingles are similar, found by chosen-path splitting.

Every set samples a few of its shingles by a shared hash, so similar sets tend to
sample the same ones; a sampled shingle splits off a bucket. Buckets that are
still large are split again by further samples, small ones are compared inside.
Independent runs repeat this until the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.llm.graph import connected_components
from traptally.llm.near_pairs import bucket_links, exact_groups
from traptally.llm.shingles import mix, shingle_set
from traptally.llm.textblocks import in_small_batches, utf8_buffers
from traptally.session import materialize

DEPTH = 3
SKETCH_BITS = 128


@dataclass(frozen=True)
class JoinSettings:
    """``sampled`` is how many shingles a set samples on average at each split."""

    similarity: float = 0.8
    words: int = 5
    recall: float = 0.99
    sampled: float = 1.5
    small_bucket: int = 50

    def runs(self) -> int:
        """Runs after which a pair at ``similarity`` has shared a path of full depth with probability ``recall``."""
        shared = 1.0
        for _ in range(DEPTH):
            shared = 1 - math.exp(-self.sampled * self.similarity * shared)
        return math.ceil(math.log(1 - self.recall) / math.log(1 - shared))


def chosen_paths(tokens: np.ndarray, runs: int, sampled: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the path keys and how many continue each path of the level above (for the first, of the set)."""
    limit = np.uint64(min(sampled / max(len(tokens), 1), 1.0) * (2**64 - 2**12))
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    levels = []
    for _ in range(DEPTH):
        grown, counts = [], np.zeros(len(paths), np.int64)
        step = max(1, 4_000_000 // max(len(tokens), 1))  # bounds the memory for long texts
        for at in range(0, len(paths), step):
            drawn = mix(tokens ^ paths[at:at + step, None])
            path, _ = np.nonzero(drawn <= limit)
            grown.append(mix(drawn[drawn <= limit] + np.uint64(1)))
            counts[at:at + step] = np.bincount(path, minlength=len(counts[at:at + step]))
        paths = np.concatenate(grown) if grown else np.zeros(0, np.uint64)
        levels.append((paths, counts if levels else np.array([len(paths)])))
    return levels


def bit_sketch(tokens: np.ndarray) -> np.ndarray:
    """128 bits as two numbers; similar sets differ in few. Each bit comes from the smallest token of one class."""
    lowest = np.zeros(SKETCH_BITS, np.uint64)
    drawn = np.sort(mix(tokens + np.uint64(77)))[::-1]
    lowest[(drawn & np.uint64(SKETCH_BITS - 1)).astype(np.int64)] = drawn  # the last one written is the smallest
    return np.packbits((mix(lowest) >> np.uint64(40)) & np.uint64(1)).view(np.int64)


_PATHS = "array<struct<key:long,deeper:array<struct<key:long,deeper:array<long>>>>>"


def _nested(levels: list[list[np.ndarray]], counts: list[list[np.ndarray]]) -> pa.Array:
    """The path trees of a batch as nested lists, one for each row."""
    column = None
    for keys, sizes in zip(reversed(levels), reversed(counts), strict=True):
        flat = pa.array(np.concatenate(keys).view(np.int64)) if keys else pa.array([], pa.int64())
        inner = flat if column is None else pa.StructArray.from_arrays([flat, column], names=["key", "deeper"])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32) if sizes else np.zeros(1, np.int32)
        column = pa.ListArray.from_arrays(pa.array(offsets), inner)
    return column


def _sketched(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """For each row its set's identity, bit sketch and path tree; rows without words are left out."""
    runs = settings.runs()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                data, offsets = utf8_buffers(batch.column(1))
                out, levels, counts = [], [[] for _ in range(DEPTH)], [[] for _ in range(DEPTH)]
                for row, node in enumerate(batch.column(0).to_pylist()):
                    tokens = shingle_set(data[offsets[row]:offsets[row + 1]], settings.words)
                    if not len(tokens):
                        continue
                    identity = np.array([tokens.sum(), mix(tokens + np.uint64(5)).sum()], np.uint64).view(np.int64)
                    out.append((node, *identity, *bit_sketch(tokens)))
                    for k, (keys, sizes) in enumerate(chosen_paths(tokens, runs, settings.sampled)):
                        levels[k].append(keys)
                        counts[k].append(sizes)
                flat = np.array(out, np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.ascontiguousarray(c)) for c in flat.T), _nested(levels, counts)],
                    names=["node", "set1", "set2", "bits1", "bits2", "paths"])

    return rows.select("node", "text").mapInArrow(sketch, f"node long, set1 long, set2 long, bits1 long, bits2 long, paths {_PATHS}")


def _small_buckets(sets: DataFrame, limit: int) -> DataFrame:
    """One row for each set and bucket, after splitting buckets over ``limit`` sets as deep as the paths go."""
    sketch = ["node", "bits1", "bits2"]
    level = sets.select(*sketch, F.explode("paths").alias("path")).select(*sketch, "path.*")
    buckets = []
    for depth in range(1, DEPTH):
        large = materialize(level.groupBy("key").count().where(F.col("count") > limit).select("key", F.lit(True).alias("large")), "large-buckets")
        marked = level.join(large, "key", "left")
        buckets.append(marked.where("large is null").select(F.col("key").alias("bucket"), *sketch))
        deeper = marked.where("large").select(*sketch, F.explode("deeper").alias("path"))
        level = deeper.select(*sketch, F.col("path").alias("key")) if depth == DEPTH - 1 else deeper.select(*sketch, "path.*")
    buckets.append(level.select(F.col("key").alias("bucket"), *sketch))
    rows = buckets[0]
    for more in buckets[1:]:
        rows = rows.union(more)
    return rows


def _overlaps(a: pd.DataFrame, b: pd.DataFrame, similarity: float) -> np.ndarray:
    """Which pairs of shingle sets have at least this Jaccard similarity."""
    sets = [np.frombuffer(x, np.uint64) for x in [*a["shingles"], *b["shingles"]]]
    sizes = np.array([len(x) for x in sets])
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(a), len(b)))
    left = owner < len(a)
    # tokens of one side only can't be shared
    both = np.flatnonzero((np.bincount(place[left], minlength=len(tokens)) > 0) & (np.bincount(place[~left], minlength=len(tokens)) > 0))
    rank = np.full(len(tokens), -1)
    rank[both] = np.arange(len(both))
    column = rank[place]
    order = np.argsort(column, kind="stable")
    for start in range(0, len(both), 4096):
        part = order[np.searchsorted(column[order], start):np.searchsorted(column[order], start + 4096)]
        held = np.zeros((len(sets), min(4096, len(both) - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held[:len(a)] @ held[len(a):].T
    union = sizes[:len(a), None] + sizes[None, len(a):] - shared
    return shared >= similarity * union - 1e-9


def similar_documents(docs: DataFrame, settings: JoinSettings | None = None) -> tuple[DataFrame, DataFrame]:
    """Link rows of ``docs`` whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Returns the rows, written once with a number ``node``, and a table with one
    line for each of them: ``node``, ``n_links`` (other rows linked directly) and
    ``component`` (the smallest node reachable by links, the row itself if there
    is none). Equal sets are compared once, for all their rows. Rows without a
    word link with nothing.
    """
    settings = settings or JoinSettings()
    rows = materialize(in_small_batches(docs).drop("node").withColumn("node", F.monotonically_increasing_id()), "documents")
    sketched = materialize(_sketched(rows, settings), "sketches")
    copies = materialize(sketched.groupBy("set1", "set2").agg(F.min("node").alias("first"), F.count("*").alias("copies")), "sets")
    sets = sketched.join(copies.select(F.col("first").alias("node")), "node")
    # a pair at the limit differs in (1 - similarity) / 2 of the bits; five standard deviations leave room for chance
    share = (1 - settings.similarity) / 2
    distance = math.ceil(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))
    groups = connected_components(bucket_links(_small_buckets(sets, settings.small_bucket), distance))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffers(batch.column(2))
            found = [shingle_set(data[a:b], settings.words).tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["node", "copies", "shingles"])

    grouped = groups.select("node").join(copies.select(F.col("first").alias("node"), "copies"), "node")
    members = rows.select("node", "text").join(grouped, "node").select("node", "copies", "text").mapInArrow(
        shingled, "node long, copies long, shingles binary")
    found = exact_groups(members, groups, lambda a, b: _overlaps(a, b, settings.similarity))
    by_set = copies.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "set1", "set2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    linked = sketched.select("node", "set1", "set2").join(by_set, ["set1", "set2"]).select("node", "n_links", "component")
    return rows, rows.select("node").join(linked, "node", "left").select(
        "node", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component"))
