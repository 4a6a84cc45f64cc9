"""Approximate jobs for dashboards and monitoring on very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traptally.operators import approx as Z
from traptally.operators import stats as T
from traptally.plans.engagement import clean_rows


def approx_user_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of classifications per volunteer."""
    return Z.user_count_quantiles(T.user_class_counts(clean_rows(spark, data_dir)))


def approx_project_distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows with approximate distinct subjects, volunteers and addresses."""
    return Z.project_distinct_totals(clean_rows(spark, data_dir))


def approx_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 0.9 quantile of plausible durations."""
    return Z.duration_quantiles(clean_rows(spark, data_dir))
