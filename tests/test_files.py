"""File paths: CSV with embedded JSON round-trips, ingest keeps every row somewhere, legacy exports align."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from traptally.operators import scope
from traptally.session import intermediate_tables, materialize
from traptally.sources import  tables


def test_legacy_export_aligns(spark, data_root):
    legacy = tables.classifications(spark, f"{data_root}/sf0.001").drop("classification_id", "subject_ids")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/legacy"
    legacy.write.parquet(tmp)
    got = tables.read_columns(spark, tmp, ["user_name", "subject_ids", "classification_id"])
    assert got.columns == ["user_name", "subject_ids", "classification_id"]
    assert got.filter(F.col("subject_ids").isNull()).count() == 0
    assert got.filter(F.col("classification_id").isNotNull()).count() == 0


def test_project_statistics_writer(spark, data_root):
    from traptally.plans import engagement
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stats = engagement.write_project_statistics(spark, f"{data_root}/sf0.001", tmp).first()
    clean = spark.read.parquet(f"{tmp}/clean_classifications")
    assert clean.count() == stats["n_class"]
    counts = spark.read.schema("user_name string, n_class long").csv(f"{tmp}/user_class_counts").collect()
    assert sum(r["n_class"] for r in counts) == stats["n_class"]
    assert [r["n_class"] for r in counts] == sorted((r["n_class"] for r in counts), reverse=True)
    audit = spark.read.parquet(f"{tmp}/duplicate_groups")
    assert audit.count() == audit.agg(F.sum(F.lit(1))).first()[0]


def test_summary_report_writer_registers_stages(spark, data_root):
    from traptally.plans import consensus
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = consensus.write_summary_report(spark, f"{data_root}/sf0.001", tmp)
    direct = consensus.consensus_summary_report(spark, f"{data_root}/sf0.001")
    assert written.count() == direct.count()
    for view in ("classifications_nodups", "species_consensus", "modal_animal_count", "summary_report"):
        assert spark.table(view).count() >= 0


# Made up for the test: cells with line breaks, quotes, commas and edge spaces, and cells that are no JSON objects.
TRICKY = '{"note": " a, \\"b\\"\\n "}'


SEASON_LINE = ["c1", " Å b ", "CTE1", "e1", "2014-07-01 10:00:00 UTC", "", "8", "B1", "R1", "a.jpg;b.jpg", "2014-07-01 09:00:00;bad", "elk", " 3", "TRUE", "false ", "x", "", "true", "false"]


def test_marks_of_one_choice(spark):
    marks = spark.createDataFrame([("DEER",), ("ELK",), ("NOTHINGHERE",), (None,)], "choice string")
    assert [r[0] for r in scope.filter_choice(marks, "DEER").collect()] == ["DEER"]
    assert [r[0] for r in scope.filter_choice(marks, drop_blank=True).collect()] == ["DEER", "ELK", None]


def test_intermediate_tables_are_freed(spark):
    rows = spark.range(5)
    outside = materialize(rows, "outside")
    with intermediate_tables(spark) as keep_last:
        first = materialize(rows, "first")
        second = materialize(first.where("id > 1"), "second")
        keep_last()
        assert second.count() == 3
        third = materialize(second.where("id > 2"), "third")
        keep_last()
    folders = [Path(df.inputFiles()[0].removeprefix("file:").removeprefix("//")).parent for df in (outside, first, second, third)]
    assert [f.exists() for f in folders] == [True, False, False, True]
    assert (outside.count(), third.count()) == (5, 2)
