"""Session helpers: a tuned SparkSession builder and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all times in the exports are
# UTC), adaptive execution for runtime re-planning (partition coalescing,
# skew-join splitting, broadcast conversion of small join sides).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # the default, INT96, has no statistics, so reads could not skip files by time
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "traptally",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs assume.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (roughly input bytes / 128 MB); locally a value near the core count
    avoids hundreds of tiny tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and streaming state.

    This is ``spark.checkpoint.dir`` (or the folder given to
    ``setCheckpointDir``). Where neither is set, it is a folder below the SQL
    warehouse, which every executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once to a fresh folder below the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once
    (an eager RDD checkpoint runs it a second time to write it), and the files
    live on shared storage, so losing an executor never forces a recompute of
    everything upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    made = _materialized.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Folders written by ``materialize`` inside ``intermediate_tables``, in order.
_materialized: ContextVar[list[str] | None] = ContextVar("materialized", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Free the disk space of tables that later steps of a long job no longer read.

    Gives a function that deletes every table that ``materialize`` has written
    inside the block so far, except the last one. Call it once that table holds
    all that the next step needs.
    """
    made: list[str] = []

    def keep_last() -> None:
        while len(made) > 1:
            path = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    token = _materialized.set(made)
    try:
        yield keep_last
    finally:
        _materialized.reset(token)
