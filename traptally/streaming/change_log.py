"""The consensus of every subject kept current as deliveries arrive, with a log of what each one changed.

A delivery decides anew only the subjects it touches. The state after it is one
folder, which counts once it is complete: after a stop, the next run goes on with the
first delivery that has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.sources import tables
from traptally.streaming.jobs import latest_version, state_dir

LOG_COLUMNS = ["delivery_week", "subject_id", "previous_species", "species", "num_classifications", "frac_votes_for_species"]


def _version(week: dt.date) -> int:
    return int(week.strftime("%Y%m%d"))


def apply_delivery(rows: DataFrame, week: dt.date, out_dir: str, workflow_id: int = 4471, version: str = "52.10") -> None:
    """Store the ``rows`` of one delivery and the new state of the subjects in it.

    Rows are stored in the order of subjects. Subjects are uploaded in the order of
    their ids and retire after some votes, so the statistics of the files let a
    delivery skip most of the old ones. A repeated delivery replaces itself.
    """
    spark = rows.sparkSession
    known = rows.withColumn("subject", C.subject_id()).filter(F.col("subject").isNotNull())
    stored = f"{out_dir}/rows/v={_version(week)}"
    known.repartitionByRange("subject").sortWithinPartitions("subject").write.mode("overwrite").parquet(stored)
    touched = spark.read.parquet(stored).select("subject").distinct()
    low, high = touched.agg(F.min("subject"), F.max("subject")).first()
    arrived = spark.read.parquet(f"{out_dir}/rows").filter((F.col("v") <= _version(week)) & F.col("subject").between(low, high))
    theirs = arrived.join(touched, "subject", "left_semi").select(*schemas.CLASSIFICATION_COLUMNS)
    now = K.species_consensus(X.survey_marks(D.dedup_then_scope(theirs, workflow_id, version)))
    state = touched.withColumnRenamed("subject", "subject_id").join(now, "subject_id", "left").select(
        "subject_id", "species", F.coalesce("num_classifications", F.lit(0)).cast("bigint").alias("num_classifications"), "frac_votes_for_species")
    if latest_version(spark, f"{out_dir}/state", _version(week)):
        before = (spark.read.parquet(f"{out_dir}/state").filter(F.col("v") < _version(week))
                       .groupBy("subject_id").agg(F.max_by(F.struct("species"), "v")["species"].alias("previous_species")))
        state = state.join(before, "subject_id", "left")
    else:
        state = state.withColumn("previous_species", F.lit(None).cast("string"))
    state.withColumn("delivery_week", F.lit(week)).write.mode("overwrite").parquet(f"{out_dir}/state/v={_version(week)}")


def run_deliveries(cls: DataFrame, out_dir: str, workflow_id: int = 4471, version: str = "52.10") -> None:
    """Apply the weekly deliveries of ``cls`` (rows created from Monday on) that ``out_dir`` has no state of yet."""
    week = F.date_trunc("week", "created_at").cast("date")
    for (monday,) in cls.select(week.alias("week")).distinct().orderBy("week").collect():
        done = latest_version(cls.sparkSession, f"{out_dir}/state", _version(monday) + 1)
        if done is None or not done.endswith(f"v={_version(monday)}"):
            start = dt.datetime.combine(monday, dt.time(), dt.UTC)
            created = F.col("created_at")
            apply_delivery(cls.filter((created >= start) & (created < start + dt.timedelta(days=7))), monday, out_dir, workflow_id, version)


def change_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per delivery and subject whose species changed, a first decision included."""
    state = spark.read.parquet(f"{out_dir}/state")
    return state.filter(~F.col("species").eqNullSafe(F.col("previous_species"))).select(*LOG_COLUMNS)


def consensus_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which answers each weekly delivery of the export changed."""
    out = state_dir(spark, "change_log")
    run_deliveries(tables.classifications(spark, data_dir), out)
    change_log(spark, out).write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")
