"""Near-duplicate embeddings by p-stable hashing for Euclidean distance.

Normalised vectors are projected on random Gaussian directions; the quantised
projections of each hash table form a bucket key. Vectors that meet in a bucket
are gathered into groups, inside which every cosine is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.llm.graph import connected_components
from traptally.llm.near_pairs import bucket_links, exact_groups
from traptally.session import materialize

WIDTH = 2.0


def collision_chance(distance: float, width: float = WIDTH) -> float:
    """The chance that one quantised projection is equal for two vectors at this Euclidean distance."""
    ratio = width / distance
    below = 0.5 * math.erfc(ratio / math.sqrt(2))
    return 1 - 2 * below - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio**2 / 2))


def table_shape(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    There are enough projections for an unrelated pair to meet about once in
    five rows and tables, and enough tables for a pair at ``min_cosine`` to meet
    somewhere with probability ``recall``.
    """
    projections = max(4, math.ceil(math.log(5 * max(rows, 2)) / -math.log(collision_chance(math.sqrt(2)))))
    together = collision_chance(math.sqrt(2 - 2 * min_cosine)) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _units(column: pd.Series | pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision and which rows have one: finite, not zero and of the common size."""
    vectors = np.zeros((len(column), size))
    for i, values in enumerate(column):
        if values is not None and len(values) == size:
            vectors[i] = np.array([np.nan if v is None else v for v in values] if None in values else values, np.float64)
    top = np.abs(vectors).max(axis=1, initial=0)
    good = np.isfinite(top) & (top > 0)
    vectors = np.where(good[:, None], vectors, 0) / np.where(good, top, 1)[:, None]
    return vectors / np.where(good, np.linalg.norm(vectors, axis=1), 1)[:, None], good


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.97, seed: int = 1) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) whose cosine is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and
    ``kept`` (whether that is the row itself). Vectors that are null, zero, of
    another size than most, or that hold null or non-finite values have no
    links. Rows that repeat a ``vec_id`` are separate vectors.
    """
    rows = materialize(vectors.select("vec_id", "embedding", F.monotonically_increasing_id().alias("node")), "vectors")
    sizes = rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size, count = (common["size"], common["count"]) if common else (1, 0)
    projections, tables = table_shape(count, min_cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        directions = random.normal(size=(size, tables * projections))
        shifts = random.uniform(0, WIDTH, tables * projections)
        mix = random.integers(1, 2**63, (tables, projections), dtype=np.uint64) | np.uint64(1)
        signs = random.normal(size=(size, 128))
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                units, good = _units(batch.column(1).to_pylist(), size)
                units, nodes = units[good], batch.column(0).to_numpy()[good]
                cells = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).astype(np.uint64)
                keys = (cells.reshape(-1, tables, projections) * mix).sum(axis=2) + np.arange(tables, dtype=np.uint64)
                keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                bits = np.packbits(units @ signs > 0, axis=1).view(np.int64)
                yield pa.record_batch({
                    "bucket": keys.ravel().view(np.int64), "node": np.repeat(nodes, tables),
                    "bits1": np.repeat(bits[:, 0], tables), "bits2": np.repeat(bits[:, 1], tables)})

    buckets = materialize(rows.select("node", "embedding").mapInArrow(hashed, "bucket long, node long, bits1 long, bits2 long"), "buckets")
    # the share of differing signs is the angle over pi; five standard deviations leave room for chance
    share = math.acos(min_cosine) / math.pi
    distance = math.ceil(128 * share + 5 * math.sqrt(128 * share * (1 - share)))
    groups = connected_components(bucket_links(buckets, distance))

    def linked(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        return _units(a["embedding"], size)[0] @ _units(b["embedding"], size)[0].T >= min_cosine

    found = exact_groups(rows.select("node", "embedding", F.lit(1).alias("copies")), groups, linked)
    marked = materialize(rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", "node", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")), "marked")
    first = marked.groupBy("component").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "node")).alias("first"))
    return marked.join(first, "component").select(
        "vec_id", "n_links", F.col("first.vec_id").alias("component_id"), (F.col("first.node") == F.col("node")).alias("kept"))
