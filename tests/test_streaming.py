"""Streaming jobs: the final tables after a restart equal the batch results exactly."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalised
from traptally.operators import activity as A
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.operators import scope as S
from traptally.sources import tables
from traptally.streaming import jobs as J


def _split_export(spark, data_root):
    """Write the smallest export as three files that arrive one by one, late copies included."""
    cls = tables.classifications(spark, f"{data_root}/sf0.001")
    cut1, cut2 = dt.datetime(2025, 4, 1), dt.datetime(2025, 5, 1)
    parts = [cls.filter(F.col("created_at") < cut1),
             cls.filter((F.col("created_at") >= cut1) & (F.col("created_at") < cut2)),
             cls.filter(F.col("created_at") >= cut2)
                .unionByName(cls.filter(F.col("created_at") < cut1).limit(20))]
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return cls, parts, src


def _deliver(part, src, i):
    part.coalesce(1).write.mode("overwrite").parquet(f"{src}/part{i}")


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return normalised(tuple(r) for r in df.collect())


def test_streams_survive_restart(spark, data_root):
    cls, parts, src = _split_export(spark, data_root)
    out = {name: tempfile.mkdtemp(prefix="run-", dir="/tmp") for name in
           ("marks", "dedup", "hourly", "sessions", "upsert")}
    everything = None
    for i, part in enumerate(parts):
        _deliver(part, src, i)
        everything = part if everything is None else everything.unionByName(part)
        # Each delivery is a restart of the same stream from its checkpoint.
        glob = f"{src}/part*"
        J.run_marks_ingest(spark, glob, out["marks"])
        J.run_dedup(spark, glob, out["dedup"])
        J.run_hourly(spark, glob, out["hourly"])
        J.run_sessions(spark, glob, out["sessions"])
        J.run_consensus_upsert(spark, glob, out["upsert"])

    live_marks = X.explode_marks(S.live_only(everything)).select(*J.MARK_COLUMNS)
    assert _rows(J.read_marks(spark, out["marks"])) == _rows(live_marks)

    first = J._first_copy(everything)
    got = J.read_dedup(spark, out["dedup"])
    assert got.count() == everything.select("classification_id").distinct().count()
    assert _rows(got) == _rows(first)

    hourly = A.hourly_activity(S.scope_major(everything, 4471, None))
    assert _rows(J.read_hourly(spark, out["hourly"])) == _rows(hourly)

    sessions = J.read_sessions(spark, out["sessions"])
    assert sessions.agg(F.sum("n_class")).first()[0] == everything.count()
    assert _rows(sessions) == _rows(J._session_rows(
        everything.select("user_name", "created_at", "classification_id"), 60.0))

    batch = K.species_consensus(X.survey_marks(D.dedup_then_scope(everything)))
    assert _rows(J.read_consensus_table(spark, out["upsert"])) == _rows(batch)


def test_streams_read_a_table_stored_as_a_folder(spark, data_root):
    cls = tables.classifications(spark, f"{data_root}/sf0.001")
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cls.repartition(3).write.parquet(tables.table_path(data_dir, "classifications"))
    expected = {
        J.stream_marks_ingest: X.explode_marks(S.live_only(cls)).select(*J.MARK_COLUMNS),
        J.stream_dedup_classifications: J._first_copy(cls),
        J.stream_hourly_activity: A.hourly_activity(S.scope_major(cls, 4471, None)),
        J.stream_user_sessions: J._session_rows(cls.select("user_name", "created_at", "classification_id"), 60.0),
        J.incremental_consensus_upsert: K.species_consensus(X.survey_marks(D.dedup_then_scope(cls))),
    }
    for job, batch in expected.items():
        found = _rows(job(spark, data_dir))
        assert found and found == _rows(batch), job.__name__


def test_hourly_stream_takes_deliveries_without_the_workflow(spark, data_root):
    cls = tables.classifications(spark, f"{data_root}/sf0.001")
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    half = F.col("created_at") < dt.datetime(2025, 4, 15)
    other = cls.filter(F.col("workflow_id") != 4471)
    parts = [other, cls.filter(half & (F.col("workflow_id") == 4471)), other, cls.filter(~half & (F.col("workflow_id") == 4471))]
    for i, part in enumerate(parts):
        _deliver(part, src, i)
        J.run_hourly(spark, f"{src}/part*", out)
        if i == 0:
            assert J.read_hourly(spark, out).count() == 0
    assert _rows(J.read_hourly(spark, out)) == _rows(A.hourly_activity(S.scope_major(cls, 4471, None)))


def test_late_rows_join_stored_sessions(spark):
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    day = dt.datetime(2025, 4, 1)
    deliveries = [[("a", 0), ("a", 100), ("b", 5), ("c", 0)], [("a", 50)], [("b", 65), ("c", 59), ("c", -30)]]
    for i, rows in enumerate(deliveries):
        cls = spark.createDataFrame([(u, day + dt.timedelta(minutes=m), n) for n, (u, m) in enumerate(rows)], "user_name string, created_at timestamp, classification_id long")
        _deliver(tables.align_export(cls), src, i)
        J.run_sessions(spark, f"{src}/part*", out, buckets=2)
        sizes = sorted((r.user_name, int((r.session_start - day).total_seconds() // 60), r.n_class) for r in J.read_sessions(spark, out).collect())
        assert sizes == [[("a", 0, 1), ("a", 100, 1), ("b", 5, 1), ("c", 0, 1)], [("a", 0, 3), ("b", 5, 1), ("c", 0, 1)],
                         [("a", 0, 3), ("b", 5, 1), ("b", 65, 1), ("c", -30, 3)]][i]
    # a batch writes the buckets of its own volunteers only
    written = spark.read.parquet(f"{out}/sessions").select("batch_id", "bucket").distinct().collect()
    assert len([r for r in written if r.batch_id == 1]) == 1
