"""Similarity joins in two steps, shared by the operators that link near-duplicates.

Rows that fall into one hash bucket are all compared there by a bit sketch; the
components of these links gather each similar group. Then all pairs inside a group
are compared exactly. Both steps work in blocks of a fixed size, so neither a
frequent bucket nor a large group is ever held by one task, and pairs are counted
where they are found instead of being written out.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.llm.graph import connected_components
from traptally.session import materialize

# Takes the members of a block, and those of a second one or None, and returns which pairs are linked.
Linker = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
# Buckets with up to this many rows are compared together, larger ones each by itself.
FEW = 64


def _near(bits: np.ndarray, others: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(bits ^ others).sum(axis=-1, dtype=np.uint8) <= max_distance


def _spanning_links(nodes: np.ndarray, bits: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Links that connect all rows which near pairs connect; a row that is reached is not compared again."""
    left, reached = np.arange(len(nodes)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = _near(bits[left], bits[at], max_distance)
        if near.any():
            found, left = left[near], left[~near]
            yield np.stack([np.full(len(found), nodes[at]), nodes[found]])
            reached.extend(found)


def _links_of_buckets(starts: np.ndarray, nodes: np.ndarray, bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Compare all pairs inside each bucket; buckets lie one after the other and begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(nodes)))
    links = [np.zeros((2, 0), np.int64)]
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
        links += _spanning_links(nodes[start:start + size], bits[start:start + size], max_distance)
    # how many rows of its bucket follow each row, where the bucket is small
    after = np.repeat(np.where(sizes > FEW, 0, starts + sizes - 1), sizes) - np.arange(len(nodes))
    rows, step = np.flatnonzero(after > 0), 1
    while len(rows):
        found = rows[_near(bits[rows], bits[rows + step], max_distance)]
        links.append(np.stack([nodes[found], nodes[found + step]]))
        step += 1
        rows = rows[after[rows] >= step]
    return np.concatenate(links, axis=1)


def bucket_links(rows: DataFrame, max_distance: int, block: int = 10_000) -> DataFrame:
    """Links between rows of one bucket whose sketches differ in at most ``max_distance`` bits.

    ``rows`` holds ``bucket``, ``node`` and the sketch ``bits1``, ``bits2`` (two
    64-bit numbers). All pairs of a bucket are compared. Buckets with over
    ``block`` rows are dealt into blocks, and every two blocks meet in a task of
    their own. Returns ``src`` and ``dst``; in large buckets only as many links
    as connect the same rows.
    """
    large = materialize(rows.groupBy("bucket").count().where(F.col("count") > block), "large-buckets")
    blocks = F.ceil(F.col("count") / block).cast("long")
    side = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != side),
                        lambda other: F.least(side, other) * blocks + F.greatest(side, other))
    placed = rows.join(large, "bucket", "left").select(
        "bucket", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("pair"),
        "node", "bits1", "bits2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            starts = np.flatnonzero(np.append(True, (held[1:, :2] != held[:-1, :2]).any(axis=1))[:len(held)])
            # the last bucket may go on in the next batch
            end = len(held) if batch is None or not len(held) else starts[-1]
            src, dst = _links_of_buckets(starts[starts < end], held[:end, 2], held[:end, 3:].view(np.uint64), max_distance)
            held = held[end:]
            yield pa.record_batch({"src": src, "dst": dst})

    together = placed.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    return together.mapInArrow(compare, "src long, dst long").distinct()


def _count_pairs(members: pd.DataFrame, linker: Linker) -> pd.DataFrame:
    """Links of each member in one block or between two, and the smallest node that it reaches there."""
    nodes, copies = members["node"].to_numpy(), members["copies"].to_numpy()
    low = members["side"].to_numpy() == members["first"].to_numpy()
    apart = members["first"].iat[0] != members["second"].iat[0]
    a, b = (np.flatnonzero(low), np.flatnonzero(~low)) if apart else (np.arange(len(nodes)),) * 2
    linked = linker(members.iloc[a], members.iloc[b])
    if not apart:
        np.fill_diagonal(linked, False)
    counts = np.zeros(len(nodes), np.int64)
    np.add.at(counts, a, linked @ copies[b])
    if apart:
        np.add.at(counts, b, copies[a] @ linked)
    root = nodes.copy()
    x, y = np.nonzero(linked)
    x, y = a[x], b[y]
    while len(x):
        lowest = np.minimum(root[x], root[y])
        if (root[x] == lowest).all() and (root[y] == lowest).all():
            break
        np.minimum.at(root, x, lowest)
        np.minimum.at(root, y, lowest)
    return pd.DataFrame({"node": nodes, "links": counts, "root": root})


def exact_groups(members: DataFrame, groups: DataFrame, linker: Linker, block: int = 1000) -> DataFrame:
    """Compare all pairs inside each candidate group.

    ``members`` holds ``node``, ``copies`` (how many equal rows a node stands for)
    and what ``linker`` needs; ``groups`` holds ``node`` and ``component``.
    Returns ``node``, ``links`` (rows behind other nodes linked to it) and
    ``component``, the smallest node that exact links reach. Nodes without a link
    may be absent.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    blocks = F.ceil(F.col("size") / block).cast("long")
    # small groups share tasks' batches, about four blocks of rows each
    shared = F.pmod(F.xxhash64("component"), F.lit(total // (4 * block) + 1))
    placed = members.join(groups.join(sizes, "component"), "node").withColumn(
        "side", F.pmod(F.xxhash64(F.lit(5), "node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = placed.withColumn("first", F.least("side", "other")).withColumn("second", F.greatest("side", "other")).withColumn(
        "cell", F.when(blocks == 1, shared).otherwise(F.xxhash64("component", "first", "second"))).drop("size", "other")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_count_pairs(part, linker) for _, part in rows.groupby(["component", "first", "second"], sort=False)]
        return pd.concat(found, ignore_index=True)

    links = materialize(cells.groupBy("cell").applyInPandas(compare, "node long, links long, root long"), "links")
    components = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return counts.join(components, "node", "left").select("node", "links", F.coalesce("component", "node").alias("component"))
