"""Table readers. Every read names its schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classifications")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflows")


def workflow_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_contents")


def season_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "season_votes")


def register_views(spark: SparkSession, data_dir: str, names=None) -> None:
    """Expose the tables as temporary views named after themselves."""
    for name in names or schemas.TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def align_export(df: DataFrame) -> DataFrame:
    """Bring an export with a subset of the columns to the full classification schema.

    Legacy exports lack ``classification_id`` and ``subject_ids``: missing
    columns become typed NULLs, and ``subject_ids`` is derived from the single
    key of ``subject_data`` so subject-keyed jobs still work. Extra columns
    are dropped.
    """
    cols = []
    for f in schemas.CLASSIFICATIONS.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "subject_ids" and "subject_data" in df.columns:
            cols.append(C.subject_id(F.lit(None).cast("bigint"), "subject_data").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Scan only ``columns`` of a classification export folder or file.

    Columns the export lacks are filled as ``align_export`` does, so a legacy
    export can be read with the same column list as a current one.
    """
    raw = spark.read.parquet(path)
    available = [c for c in columns if c in raw.columns]
    needs_subject = "subject_ids" in columns and "subject_ids" not in raw.columns
    if needs_subject and "subject_data" in raw.columns and "subject_data" not in available:
        available.append("subject_data")
    return align_export(raw.select(*available)).select(*columns)


def read_subjects(spark: SparkSession, data_dir: str, workflow_id: int | None = None) -> DataFrame:
    """The subjects export, optionally only the rows linked to one workflow."""
    df = subjects(spark, data_dir)
    return df if workflow_id is None else df.filter(F.col("workflow_id") == F.lit(workflow_id))


def read_saved(spark: SparkSession, path: str, schema=None, fmt: str = "parquet",
               header: bool = True) -> DataFrame:
    """Re-read a saved result (Parquet, or CSV with an explicit schema) to resume a pipeline."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", header).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
