"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _hook_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``larger_only`` keeps the neighbours above the node itself (the large-star
    step); otherwise the neighbours below it and the node itself are re-linked
    (the small-star step).
    """
    around = _both_ways(edges) if larger_only else edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    lowest = around.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    joined = around.join(lowest, "src")
    if larger_only:
        linked = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        linked = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            lowest.select("src", F.col("low").alias("dst")))
    return linked.where("src <> dst").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The component of every node that has a link.

    ``edges`` holds two comparable columns ``src`` and ``dst``; rows with a
    null or with equal ends are ignored. Returns ``node`` and ``component``,
    the smallest node that can be reached. Each round writes its links to the
    shared checkpoint folder, so a lost executor never repeats earlier rounds,
    and nothing but two totals reaches the driver. Links form stars after a
    logarithmic number of rounds; running out of ``max_rounds`` is an error.
    """
    links = materialize(edges.select("src", "dst").where("src <> dst").distinct(), "components")
    before = None
    for _ in range(max_rounds):
        links = materialize(_hook_to_smallest(_hook_to_smallest(links, True), False), "components")
        total = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if total == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
        before = total
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
