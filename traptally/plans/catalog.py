"""Workflow catalog jobs: labelled items, tasks, structure and label slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traptally.operators import catalog as K
from traptally.sources import tables


def workflow_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every workflow version in use, labelled in every language."""
    return K.workflow_catalog(tables.classifications(spark, data_dir), tables.workflows(spark, data_dir),
                              tables.workflow_contents(spark, data_dir)).select(*K.CATALOG_COLUMNS)


def write_workflow_catalog(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the catalog as a dimension table partitioned by workflow."""
    workflow_catalog_build(spark, data_dir).write.partitionBy("workflow_id").parquet(path)


def workflow_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks of each version in use with their English question text."""
    return K.workflow_tasks(tables.classifications(spark, data_dir), tables.workflows(spark, data_dir),
                            tables.workflow_contents(spark, data_dir), "en")


def workflow_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task structure counts of each workflow row."""
    return K.workflow_structure(tables.workflows(spark, data_dir))


def label_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-safe slugs of every workflow label."""
    return K.label_slugs(tables.workflow_contents(spark, data_dir))
