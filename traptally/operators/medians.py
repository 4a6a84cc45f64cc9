"""Exact medians of groups of any size.

Spark's ``median`` gathers all distinct values of a group in one task. That suits
nearly all groups. For the few that hold a large share of all rows, the median is
selected instead: passes over partial counts narrow the range in which it lies,
until one value is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.session import materialize

PASS_BITS = 16


def selected_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The interpolated median of the bigint column ``value`` per ``keys``, as ``median``.

    Each pass splits the range that holds the median into 65,536 parts and counts
    the values in each, so a task sees at most that many counts of a group. NULL
    values are ignored; groups without others, or with a NULL key, give no row.
    """
    v = F.col(value)
    counts = materialize(rows.filter(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n")), "value_counts")
    size = counts.groupBy(*keys).agg(F.sum("__n").alias("__size"))
    # the two middle ranks, counted from 0; equal for an odd number of values
    ranks = F.array(F.floor((F.col("__size") - 1) / 2), F.floor(F.col("__size") / 2))
    found = size.select(*keys, F.posexplode(ranks).alias("__half", "__rank"), F.lit(0).cast("bigint").alias("__range"))
    upto = F.sum("__n").over(Window.partitionBy(*keys, "__half").orderBy("__part"))
    for shift in range(64 - PASS_BITS, -1, -PASS_BITS):
        outer = F.lit(0).cast("bigint") if shift == 64 - PASS_BITS else F.shiftright("__v", shift + PASS_BITS)
        parts = (counts.groupBy(*keys, outer.alias("__range"), F.shiftright("__v", shift).alias("__part"))
                       .agg(F.sum("__n").alias("__n")))
        placed = found.join(parts, [*keys, "__range"]).withColumn("__upto", upto)
        before = F.col("__upto") - F.col("__n")
        found = (placed.filter((before <= F.col("__rank")) & (F.col("__rank") < F.col("__upto")))
                       .select(*keys, "__half", (F.col("__rank") - before).alias("__rank"), F.col("__part").alias("__range")))
    return found.groupBy(*keys).agg(F.avg("__range").alias("median"))


def large_groups(rows: DataFrame, key: str, least_rows: int) -> DataFrame | None:
    """The values of ``key`` with at least ``least_rows`` rows, or None when there are none.

    There are at most as many as ``least_rows`` fits into the number of all rows.
    """
    found = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= least_rows).select(key)
    return None if found.isEmpty() else materialize(found, "large_groups")
