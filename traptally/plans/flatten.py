"""Flattening jobs: marks, subject records, metadata, per-task answers, deer vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import flatten as X
from traptally.operators import quality as Q
from traptally.operators import scope as S
from traptally.sources import tables


def _cls(spark, data_dir):
    return tables.classifications(spark, data_dir)


def explode_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per species mark of every classification."""
    return X.explode_marks(_cls(spark, data_dir))


def flatten_subject_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject id, capture id, images and retirement record per classification."""
    return X.flatten_subject_data(_cls(spark, data_dir))


def classification_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per survey mark with classification, subject and retirement fields."""
    return X.classification_flat_report(_cls(spark, data_dir))


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw answer text per classification and task."""
    return X.question_answers(_cls(spark, data_dir))


def marks_per_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey marks plus shortcut entries, and survey list length, per classification."""
    return X.marks_per_classification(_cls(spark, data_dir))


def deer_composition_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herd composition and behaviours per deer mark."""
    return X.deer_composition_vectors(_cls(spark, data_dir))


def busiest_subject(cls: DataFrame) -> DataFrame:
    """The subject with the most classifications (smallest id on ties), as one row."""
    return (cls.groupBy(C.subject_id().alias("subject_id")).count()
               .filter(F.col("subject_id").isNotNull())
               .orderBy(F.col("count").desc(), F.col("subject_id")).limit(1))


def subject_drilldown(spark: SparkSession, data_dir: str, subject: int | None = None) -> DataFrame:
    """Every classification and mark of one subject (default: the most classified one)."""
    cls = _cls(spark, data_dir)
    if subject is None:
        subject = busiest_subject(cls).first()["subject_id"]
    return X.subject_drilldown(cls, subject)


def repeat_classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers who classified a survey subject more than once, and whether they agreed."""
    return Q.repeat_classification_audit(S.scope_major(_cls(spark, data_dir), 4471, None))
