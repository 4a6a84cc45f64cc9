"""Classifications stored by subject, so that consensus jobs need not move them.

Nearly every consensus job compares the rows of one subject. A table that is bucketed
by subject pays for that exchange once, when it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.operators import scope as S


def write_by_subject(cls: DataFrame, table: str, buckets: int = 512) -> None:
    """Save ``cls`` as catalog table ``table`` with a column ``subject_id``, bucketed and sorted by it.

    Choose ``buckets`` so that one holds a few hundred megabytes; each is read by one task.
    """
    keyed = cls.withColumn("subject_id", C.subject_id())
    (keyed.repartition(buckets, "subject_id").write.bucketBy(buckets, "subject_id").sortBy("subject_id").saveAsTable(table))


def first_per_volunteer(spark: SparkSession, table: str) -> DataFrame:
    """One row per subject and volunteer, over all workflows, without an exchange.

    The same rows as the dedup of an export that is not stored by subject.
    """
    order = [F.col(c).asc_nulls_first() for c in D.FIRST_ORDER + D.TIE_ORDER]
    rank = F.row_number().over(Window.partitionBy("subject_id", "user_name").orderBy(*order))
    return spark.table(table).withColumn("__rank", rank).filter("__rank = 1").drop("__rank")


def species_consensus(spark: SparkSession, table: str, workflow_id: int = 4471, version: str = "52.10") -> DataFrame:
    """The consensus species per subject. No step moves classifications between tasks."""
    rows = S.scope_exact(first_per_volunteer(spark, table), workflow_id, version)
    return K.species_consensus(X.mark_rows(rows).select("subject_id", "choice"))


def count_duplicates(spark: SparkSession, table: str) -> DataFrame:
    """Per subject, how many rows repeat an earlier one of the same volunteer, without an exchange."""
    pairs = spark.table(table).groupBy("subject_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("subject_id").agg(F.sum(F.col("n") - 1).alias("n_surplus")).filter("n_surplus > 0")
