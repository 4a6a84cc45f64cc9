"""Who came back, who left and who is new, from small stored summaries of volunteers.

A theta sketch keeps a sample of hashed names. Sketches of single days can be merged
into any period, intersected and subtracted, so old exports need not be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exact up to about 2**15 volunteers, beyond that a standard error of 0.6% of all volunteers compared.
LG_SIZE = 15


def store_daily_volunteers(rows: DataFrame, path: str) -> None:
    """Write one summary of the volunteers of each UTC day below ``path``.

    A later export with new days is added by writing it to the same folder; days that
    arrive again are merged when read.
    """
    # sketches pass over empty texts, so each name gets a first letter
    named = F.concat(F.lit("v"), "user_name")
    days = rows.groupBy(F.to_date("created_at").alias("day")).agg(F.theta_sketch_agg(named, LG_SIZE).alias("volunteers"))
    days.write.mode("append").parquet(path)


def turnover(periods: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare two periods for each row of ``pairs`` (``earlier``, ``later``).

    ``periods`` has ``period`` and the sketch ``volunteers``. Adds ``n_earlier``, ``n_later``,
    ``n_returned`` (active in both), ``n_lost`` and ``n_gained``.
    """
    def side(name: str) -> DataFrame:
        return periods.select(F.col("period").alias(name), F.col("volunteers").alias(f"in_{name}"))

    def size(sketch: F.Column) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    both = pairs.join(side("earlier"), "earlier").join(side("later"), "later")
    a, b = F.col("in_earlier"), F.col("in_later")
    return both.select("earlier", "later", size(a).alias("n_earlier"), size(b).alias("n_later"), size(F.theta_intersection(a, b)).alias("n_returned"),
                       size(F.theta_difference(a, b)).alias("n_lost"), size(F.theta_difference(b, a)).alias("n_gained"))


def weekly_turnover(days: DataFrame) -> DataFrame:
    """Turnover between any two weeks (from Monday) that have volunteers, from the stored days."""
    weeks = days.groupBy(F.date_trunc("week", "day").cast("date").alias("period")).agg(F.theta_union_agg("volunteers", LG_SIZE).alias("volunteers"))
    # every pair is asked for; a year has 52 weeks, however many volunteers
    known = days.select(F.date_trunc("week", "day").cast("date").alias("earlier")).distinct()
    last = F.to_date(F.lit(None)) if days.isEmpty() else F.lit(known.agg(F.max("earlier")).first()[0])
    later = F.filter(F.sequence("earlier", last, F.expr("INTERVAL 7 DAYS")), lambda week: week > F.col("earlier"))
    pairs = known.select("earlier", F.explode(later).alias("later"))
    return turnover(weeks, pairs).withColumnsRenamed({"earlier": "earlier_week", "later": "later_week"})
