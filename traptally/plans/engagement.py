"""Engagement jobs: project report, per-user counts, effort, sessions, activity over time.

Parameters default to the survey workflow (4471) and its major version 52;
the ``write_*`` functions perform the file outputs that go with each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import activity as A
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.operators import medians as M
from traptally.operators import scope as S
from traptally.operators import sessions as U
from traptally.operators import stats as T
from traptally.operators import turnover as V
from traptally.session import materialize, scratch_path
from traptally.sources import files, tables

WORKFLOW_ID = 4471
MAJOR = 52


def _cls(spark, data_dir):
    return tables.classifications(spark, data_dir)


def clean_rows(spark: SparkSession, data_dir: str, workflow_id: int | None = WORKFLOW_ID,
               major: int | None = MAJOR) -> DataFrame:
    """Scoped, live, deduplicated classifications (the project-cleaning output)."""
    return D.dedup_first_in_scope(_cls(spark, data_dir), workflow_id, major)


def project_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of project-wide figures for workflow 4471, major version 52."""
    scoped = S.scope_major(_cls(spark, data_dir), WORKFLOW_ID, MAJOR)
    kept = D.keep_first(S.live_only(scoped)).withColumn("subject_ids", C.subject_id())
    # The figures are separate aggregates, so the few columns they need are written once.
    needed = kept.select("classification_id", "created_at", "user_name", "user_ip", "subject_ids",
                         F.lit(None).cast("string").alias("subject_data"))
    return T.project_statistics(scoped, materialize(needed, "clean_classifications"))


def write_project_statistics(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean table, the duplicate audit and the ranked per-user counts."""
    out = out_dir.rstrip("/")
    cls = _cls(spark, data_dir)
    scoped_live = S.live_only(S.scope_major(cls, WORKFLOW_ID, MAJOR))
    D.keep_first(scoped_live).write.parquet(f"{out}/clean_classifications")
    kept = spark.read.parquet(f"{out}/clean_classifications")
    D.duplicate_groups(scoped_live).write.parquet(f"{out}/duplicate_groups")
    counts = T.user_class_counts(kept).orderBy(F.col("n_class").desc(), F.col("user_name").asc())
    files.write_csv(counts.select("user_name", "n_class"), f"{out}/user_class_counts", header=False)
    return T.project_statistics(S.scope_major(cls, WORKFLOW_ID, MAJOR), kept)


def user_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifications per volunteer after project cleaning."""
    return T.user_class_counts(clean_rows(spark, data_dir))


def write_user_class_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Headerless CSV of per-user counts, by count descending then name."""
    counts = user_class_counts(spark, data_dir).orderBy(F.col("n_class").desc(), F.col("user_name").asc())
    files.write_csv(counts.select("user_name", "n_class"), out_dir, header=False)


def user_contribution_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per count value, for all and for registered volunteers."""
    return T.user_count_histogram(user_class_counts(spark, data_dir))


def user_contribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, median of per-user counts by user group (all, registered, anonymous)."""
    return T.user_count_stats(user_class_counts(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most prolific volunteers after cleaning."""
    return T.leaderboard(user_class_counts(spark, data_dir), 10)


def contribution_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of classifications per volunteer."""
    return T.gini(user_class_counts(spark, data_dir))


def effort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteer effort from plausible durations."""
    return T.effort_summary(clean_rows(spark, data_dir))


def subject_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifications per photo after cleaning."""
    return T.subject_coverage(clean_rows(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, active, new and registered volunteers, silent days filled."""
    return T.daily_activity(clean_rows(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by first-activity week."""
    return T.retention_cohorts(clean_rows(spark, data_dir))


def workflow_versions_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow ids and versions in the export with counts and time range."""
    return T.workflow_versions_present(_cls(spark, data_dir))


def sessionize_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session number of every classification (60-minute gap)."""
    s = U.sessionize(_cls(spark, data_dir).select("classification_id", "user_name", "created_at"))
    return s.select("classification_id", "user_name", "created_at", "session_number")


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per volunteer session."""
    rows = _cls(spark, data_dir)
    timed = U.with_duration_minutes(rows).select("classification_id", "user_name", "created_at", "d")
    return U.session_table(U.sessionize(timed), large=M.large_groups(rows, "user_name", U.LARGE_VOLUNTEER))


def concurrent_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many volunteers were active at one moment: the peak, when it was first reached, and the mean."""
    sessioned = U.sessionize(_cls(spark, data_dir).select("classification_id", "user_name", "created_at"))
    spans = sessioned.groupBy("user_name", "session_number").agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"))
    return A.concurrent_volunteers(spans)


def volunteer_turnover(spark: SparkSession, data_dir: str, workflow_id: int = WORKFLOW_ID) -> DataFrame:
    """Returned, lost and gained volunteers between any two weeks, from one stored summary a day."""
    store = scratch_path(spark, "volunteer_days")
    V.store_daily_volunteers(S.scope_major(_cls(spark, data_dir), workflow_id, None), store)
    return V.weekly_turnover(spark.read.parquet(store))


def user_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-volunteer session profile over all rows."""
    rows = _cls(spark, data_dir).select("classification_id", "user_name", "user_id", "created_at", "metadata")
    return U.user_session_profile(rows, large=M.large_groups(rows, "user_name", U.LARGE_VOLUNTEER))


def hourly_activity_report(spark: SparkSession, data_dir: str, workflow_id: int | None = WORKFLOW_ID,
                           major: int | None = None) -> DataFrame:
    """Dense hourly series for a workflow (optionally one major version)."""
    rows = S.scope_major(_cls(spark, data_dir), workflow_id, major)
    return A.hourly_activity_report(rows.select("user_name", "created_at"))


def approx_hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows with approximate distinct volunteers."""
    rows = S.scope_major(_cls(spark, data_dir), WORKFLOW_ID, None)
    return A.approx_hourly_distinct_users(rows)


def live_project_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifications made while the project was live."""
    return S.live_only(_cls(spark, data_dir))


def live_project_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the live filter removes."""
    return S.count_not_live(_cls(spark, data_dir))


def valid_duration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a plausible browser duration, with that duration in seconds."""
    return S.valid_durations(_cls(spark, data_dir)).select(
        "classification_id", "user_name", "created_at", "duration_seconds")


def scope_by_major_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of workflow 4471, major version 52."""
    return S.scope_major(_cls(spark, data_dir), WORKFLOW_ID, MAJOR)


def scope_by_exact_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of workflow 4471, version 52.10."""
    return S.scope_exact(_cls(spark, data_dir), WORKFLOW_ID, "52.10")


def dedup_first_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped, live rows with one row per volunteer, subject and version."""
    return clean_rows(spark, data_dir)


def dedup_then_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per subject and volunteer over all workflows, then version 52.10."""
    return D.dedup_then_scope(_cls(spark, data_dir), WORKFLOW_ID, "52.10")


def duplicate_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the subject-and-volunteer dedup removes, with their rank."""
    return D.duplicate_surplus_rows(_cls(spark, data_dir), WORKFLOW_ID, "52.10")


def _scoped_live(spark, data_dir):
    return S.live_only(S.scope_major(_cls(spark, data_dir), WORKFLOW_ID, MAJOR))


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject-volunteer pairs classified more than once in the whole export."""
    return D.repeated_pairs(_cls(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of each repeated volunteer-subject-version key."""
    return D.duplicate_groups(_scoped_live(spark, data_dir))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows, their share and the repeated keys, as one row."""
    return D.duplicate_stats(_scoped_live(spark, data_dir))


def parse_classification_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed browser times, live flag, creation time and day per row."""
    return X.parse_classification_metadata(_cls(spark, data_dir))
