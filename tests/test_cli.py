"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from traptally.__main__ import main, resolve
from traptally.plans import consensus
from traptally.streaming import jobs


def test_resolve_finds_plan_and_stream_jobs():
    assert resolve("consensus.species_consensus") is consensus.species_consensus
    assert resolve("streaming.jobs.stream_hourly_activity") is jobs.stream_hourly_activity


def test_cli_writes_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cons"
    main(["consensus.species_consensus", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.count() == consensus.species_consensus(spark, f"{data_root}/sf0.001").count()
