"""Structured Streaming jobs over an arriving classification export.

Every job reads the export folder with ``readStream`` and an explicit schema,
and writes with ``foreachBatch``. Each micro-batch writes its output into a
folder named by its batch id with overwrite semantics, and the stream's
checkpoint records which batch ids are committed. A restart therefore re-runs
at most the last uncommitted batch, which replaces its own folder: nothing is
lost and nothing is written twice. Late rows are never dropped (no watermark
discards data). Results that depend on all rows are kept current by
re-emitting only what a batch touched -- the hours it added rows to, the
volunteers whose sessions it changed, the subjects whose consensus it
changed -- as a newer version; the first copy of each classification is
merged from per-batch candidates when read.

All state lives below ``<spark.checkpoint.dir>/<job>/`` on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from traptally import schemas
from traptally.functions import columns as C
from traptally.operators import activity as A
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.operators import sessions as U
from traptally.plans.export import validation_reason
from traptally.session import scratch_path


def read_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The classification export folder as a stream, typed by the explicit schema."""
    reader = spark.readStream.schema(schemas.CLASSIFICATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def export_path(data_dir: str) -> str:
    """The classifications table below ``data_dir``, one file or a folder of parts.

    It is a pattern because a stream takes a plain path for a folder.
    """
    return f"{data_dir.rstrip('/')}/classifications.parque[t]"


def _run(stream: DataFrame, state_dir: str, handle) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
                   .option("checkpointLocation", f"{state_dir}/_checkpoint")
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def state_dir(spark: SparkSession, job: str) -> str:
    """A fresh state folder for one run of ``job`` below the checkpoint root."""
    return scratch_path(spark, job)


# --- marks ingest ------------------------------------------------------------------

MARK_COLUMNS = ["classification_id", "subject_id", "user_name", "workflow_id", "workflow_version",
                "created_at", "task", "mark_index", "choice", "answers", "number_of_animals"]


def run_marks_ingest(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Append live species marks of arriving rows to ``out_dir/marks``; quarantine bad rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", validation_reason(batch, one_subject=False))
        _write_batch(tagged.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
        good = tagged.filter(F.col("reason").isNull() & C.live_flag())
        _write_batch(X.explode_marks(good).select(*MARK_COLUMNS), f"{out_dir}/marks", batch_id)

    _run(read_stream(spark, source_dir), out_dir, handle)


def read_marks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/marks").select(*MARK_COLUMNS)


def stream_marks_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks table built by the streaming ingest over the export."""
    out = state_dir(spark, "marks_ingest")
    run_marks_ingest(spark, export_path(data_dir), out)
    return read_marks(spark, out)


# --- dedup ---------------------------------------------------------------------------

_KEEP_ORDER = ["created_at", "annotations", "metadata"]


def _first_copy(df: DataFrame) -> DataFrame:
    """One row per classification id: smallest created_at, then annotations, then metadata."""
    others = [c for c in schemas.CLASSIFICATION_COLUMNS if c not in ["classification_id", *_KEEP_ORDER]]
    row = F.struct(*[F.col(c) for c in _KEEP_ORDER + others])
    return (df.groupBy("classification_id").agg(F.min(row).alias("__r"))
              .select("classification_id", "__r.*").select(*schemas.CLASSIFICATION_COLUMNS))


def run_dedup(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Write each batch's first copy per classification id; reads merge across batches."""
    _run(read_stream(spark, source_dir), out_dir,
         lambda batch, batch_id: _write_batch(_first_copy(batch), f"{out_dir}/candidates", batch_id))


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated table: the first copy per id across all committed batches."""
    return _first_copy(spark.read.schema(schemas.CLASSIFICATIONS).parquet(f"{out_dir}/candidates"))


def stream_dedup_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    out = state_dir(spark, "dedup")
    run_dedup(spark, export_path(data_dir), out)
    return read_dedup(spark, out)


# --- hourly activity -------------------------------------------------------------------

def _hourly_rows(per_user: DataFrame) -> DataFrame:
    reg = C.is_registered()
    return (per_user.groupBy("time_start").agg(
                F.sum("n").alias("n_class_total"),
                F.sum(F.when(reg, F.col("n")).otherwise(0)).alias("n_class_registered"),
                F.sum(F.when(~reg, F.col("n")).otherwise(0)).alias("n_class_unregistered"),
                F.count(F.lit(1)).alias("n_users_total"),
                F.count_if(reg).alias("n_users_registered"),
                F.count_if(~reg).alias("n_users_unregistered"))
            .withColumn("time_end", F.col("time_start") + F.expr("INTERVAL 1 HOUR"))
            .select("time_start", "time_end", *[F.col(c).cast("bigint").alias(c) for c in A.COUNT_COLUMNS]))


def run_hourly(spark: SparkSession, source_dir: str, out_dir: str, workflow_id: int = 4471) -> None:
    """Per batch: store (hour, volunteer) counts, then re-emit the hourly rows of the hours it touched.

    Partial counts are partitioned by day, so recomputing a touched hour reads
    only that day's folders (dynamic partition pruning on the small set of
    touched hours). Emitted rows carry the batch id; the newest row of an hour
    is its current value, so late rows simply produce a newer version.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.filter(F.col("workflow_id") == F.lit(workflow_id))
                     .groupBy(F.date_trunc("hour", "created_at").alias("time_start"), "user_name")
                     .agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("time_start")))
        part.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/partials/batch_id={batch_id}")
        # with its schema, a delivery without a row of the workflow can be read too
        touched = (spark.read.schema(part.schema).parquet(f"{out_dir}/partials/batch_id={batch_id}")
                        .select("day", "time_start").distinct())
        every = (spark.read.schema(StructType([*part.schema, StructField("batch_id", LongType())])).parquet(f"{out_dir}/partials")
                      .filter(F.col("batch_id") <= batch_id))
        per_user = (every.join(touched, ["day", "time_start"], "left_semi")
                         .groupBy("time_start", "user_name").agg(F.sum("n").alias("n")))
        _write_batch(_hourly_rows(per_user), f"{out_dir}/hourly", batch_id)

    _run(read_stream(spark, source_dir), out_dir, handle)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current hourly rows (active hours only): the newest emitted version of each hour."""
    rows = spark.read.parquet(f"{out_dir}/hourly")
    cols = ["time_start", "time_end", *A.COUNT_COLUMNS]
    latest = rows.groupBy("time_start").agg(F.max_by(F.struct(*cols[1:]), F.col("batch_id")).alias("__r"))
    return latest.select("time_start", "__r.*").select(*cols)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = state_dir(spark, "hourly")
    run_hourly(spark, export_path(data_dir), out)
    return read_hourly(spark, out)


def with_settled(hourly: DataFrame, late_hours: int = 72) -> DataFrame:
    """A series without gaps, where ``settled`` marks hours that ended ``late_hours`` or more before the newest row.

    Rows that arrive later still correct their hour. Hours are whole, so the
    newest row's hour decides as its exact time would.
    """
    series = A.fill_silent_hours(hourly)
    # One row for each hour, so a window over all of them stays small.
    newest = F.max("time_start").over(Window.partitionBy())
    return series.withColumn("settled", F.unix_seconds(newest) - F.unix_seconds("time_end") >= late_hours * 3600)


def hourly_activity_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series of the arriving export, silent hours included, with the hours that may still change."""
    out = state_dir(spark, "hourly_live")
    run_hourly(spark, export_path(data_dir), out)
    return with_settled(read_hourly(spark, out))


# --- sessions -----------------------------------------------------------------------------

def _session_rows(events: DataFrame, gap_minutes: float) -> DataFrame:
    s = U.sessionize(events, gap_minutes)
    return (s.groupBy("user_name", "session_number")
             .agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
                  F.count(F.lit(1)).alias("n_class"))
             .select("user_name", "session_start", "session_end", "n_class"))


def merge_sessions(sessions: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """Unite a volunteer's sessions that overlap or lie less than ``gap_minutes`` apart."""
    earlier = Window.partitionBy("user_name").orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = last_end.isNull() | (F.unix_micros("session_start") - F.unix_micros(last_end) >= int(gap_minutes * C.MICROS_PER_MINUTE))
    numbered = sessions.withColumn("__opens", opens.cast("int")).withColumn("__number", F.sum("__opens").over(earlier))
    return (numbered.groupBy("user_name", "__number")
                    .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_class").alias("n_class"))
                    .drop("__number"))


SESSION_STATE = "user_name string, session_start timestamp, session_end timestamp, n_class long, batch_id long, bucket int"


def _current_buckets(state: DataFrame) -> DataFrame:
    """The rows of the newest version of every bucket. There are as many versions as buckets and batches, not as rows."""
    newest = state.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return state.join(newest, ["bucket", "batch_id"], "left_semi")


def run_sessions(spark: SparkSession, source_dir: str, out_dir: str, gap_minutes: float = 60.0, buckets: int = 64) -> None:
    """Per batch: build the sessions of its rows and merge them into the stored ones.

    Volunteers fall into ``buckets`` by name. A batch reads and rewrites the buckets
    of its volunteers only, as a new version, and no single rows are kept: a late
    row is a short session, which may extend a stored one or join two. The number of
    buckets must stay the same for a state folder.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("user_name"), F.lit(buckets)).cast("int")
        rows = batch.select("user_name", "created_at", "classification_id")
        new = _session_rows(rows, gap_minutes)
        if batch_id:
            touched = [r[0] for r in rows.select(bucket).distinct().collect()]
            stored = spark.read.schema(SESSION_STATE).parquet(f"{out_dir}/sessions")
            old = _current_buckets(stored.filter((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched)))
            new = merge_sessions(new.unionByName(old.select(*new.columns)), gap_minutes)
        (new.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
            .parquet(f"{out_dir}/sessions/batch_id={batch_id}"))

    _run(read_stream(spark, source_dir), out_dir, handle)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current sessions: the newest version of every bucket of volunteers."""
    rows = _current_buckets(spark.read.schema(SESSION_STATE).parquet(f"{out_dir}/sessions"))
    return rows.select("user_name", "session_start", "session_end", "n_class")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = state_dir(spark, "sessions")
    run_sessions(spark, export_path(data_dir), out)
    return read_sessions(spark, out)


# --- incremental consensus ------------------------------------------------------------------

_CANDIDATE_COLUMNS = schemas.CLASSIFICATION_COLUMNS


def latest_version(spark: SparkSession, table_dir: str, before: int):
    """Path of the newest committed table version older than ``before``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if v < before and (best is None or v > best):
                best = v
    return None if best is None else f"{table_dir}/v={best}"


def run_consensus_upsert(spark: SparkSession, source_dir: str, out_dir: str,
                         workflow_id: int = 4471, version: str = "52.10") -> None:
    """Per batch, recompute consensus for the subjects it touched and upsert them.

    Batch ``n`` reads the newest table version older than ``n``, replaces the
    touched subjects' rows and writes version ``n``; replaying a batch rewrites
    the same version, so the upsert is idempotent.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        cand = batch.select(*_CANDIDATE_COLUMNS).withColumn("__subject", C.subject_id())
        _write_batch(cand, f"{out_dir}/candidates", batch_id)
        touched = cand.select("__subject").distinct()
        every = spark.read.parquet(f"{out_dir}/candidates")
        every = every.filter(F.col("batch_id") <= batch_id).drop("batch_id")
        rows = every.join(touched, "__subject", "left_semi").drop("__subject")
        fresh = K.species_consensus(X.survey_marks(D.dedup_then_scope(rows, workflow_id, version)))
        previous = latest_version(spark, f"{out_dir}/table", batch_id)
        if previous is not None:
            kept = (spark.read.parquet(previous)
                         .join(touched.withColumnRenamed("__subject", "subject_id"), "subject_id", "left_anti"))
            fresh = kept.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{out_dir}/table/v={batch_id}")

    _run(read_stream(spark, source_dir), out_dir, handle)


def read_consensus_table(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_version(spark, f"{out_dir}/table", 1 << 62)
    return spark.read.parquet(latest)


def incremental_consensus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = state_dir(spark, "consensus_upsert")
    run_consensus_upsert(spark, export_path(data_dir), out)
    return read_consensus_table(spark, out)

