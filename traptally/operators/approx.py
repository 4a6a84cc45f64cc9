"""Approximate aggregates for very large exports: sketches instead of exact sorts.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a fixed
size binary state per group that merges map-side and across runs (sketches
can be stored and unioned later), with a relative standard error of about
1.04 / sqrt(2^lg_k) and exact counting while a group is small. Quantiles use
``percentile_approx`` (a Greenwald-Khanna summary). Neither needs a shuffle of
raw values or a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.functions import columns as C

QUANTILES = [0.5, 0.9, 0.99]


def user_count_quantiles(counts: DataFrame, ps=QUANTILES) -> DataFrame:
    """Approximate quantiles of classifications per volunteer."""
    q = counts.agg(F.percentile_approx("n_class", list(ps), 10_000).alias("__q"))
    z = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]), F.col("__q"))
    return q.select(F.inline(z).alias("p", "value_p")).select(
        "p", F.col("value_p").cast("bigint").alias("value_p"))


def approx_distinct(col, lg_k: int = 16) -> F.Column:
    """Estimated distinct non-null values of ``col`` from an HLL sketch.

    lg_k 16 gives a relative standard error near 0.4% (three standard errors
    stay under 2%); lg_k 14 near 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def project_distinct_totals(rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact row count with approximate distinct subjects, volunteers and addresses."""
    return rows.agg(F.count(F.lit(1)).alias("n_class"),
                    approx_distinct(C.subject_id(), lg_k).alias("approx_subjects"),
                    approx_distinct(F.col("user_name"), lg_k).alias("approx_users"),
                    approx_distinct(F.col("user_ip"), lg_k).alias("approx_ips"))


def duration_quantiles(rows: DataFrame, ps=(0.5, 0.9), max_seconds: float = 1800.0) -> DataFrame:
    """Approximate quantiles of plausible durations (0 < d < max_seconds), with the exact count."""
    t = C.with_metadata_times(rows)
    secs = C.duration_micros("started_at", "finished_at") / F.lit(float(C.MICROS_PER_SECOND))
    valid = t.select(secs.alias("s")).filter((F.col("s") > 0) & (F.col("s") < F.lit(max_seconds)))
    q = valid.agg(F.count(F.lit(1)).alias("n_valid"),
                  F.percentile_approx("s", list(ps), 10_000).alias("__q"))
    z = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]), F.col("__q"))
    return q.select("n_valid", F.inline(z).alias("p", "approx_seconds")).select(
        "p", "n_valid", F.col("approx_seconds").cast("double").alias("approx_seconds"))
