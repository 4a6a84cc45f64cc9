"""Volunteer sessions: a new session starts after a silence of ``gap_minutes`` or more.

Sessionizing needs each volunteer's rows in time order, and volunteer activity
is very skewed: one account can hold a large share of all rows. A window
partitioned by volunteer alone would put that account's whole history in one
task, and adaptive execution cannot split a window partition. So rows are
ordered within (volunteer, time bucket) partitions instead; a small
per-bucket summary -- one row per volunteer and bucket -- carries the last
time of the previous bucket and the running session offset across bucket
boundaries. The result is exact for any bucket size, and a hot volunteer's
rows spread over as many tasks as they have active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import medians as M
from traptally.session import materialize

# Volunteers with so many rows have their medians selected over many tasks.
LARGE_VOLUNTEER = 5_000_000

ORDER = ["created_at", "classification_id"]


def sessionize(rows: DataFrame, gap_minutes: float = 60.0, user: str = "user_name",
               bucket: str = "day", with_total: bool = False) -> DataFrame:
    """Add ``session_number`` (from 1) per volunteer, ordered by created_at then id.

    A row starts a session when it is the volunteer's first or when at least
    ``gap_minutes`` have passed since the previous row (an exact gap splits).
    With ``with_total`` each row also carries ``user_sessions``, the
    volunteer's number of sessions, taken from the per-bucket summary so no
    window ever spans a volunteer's whole history.
    """
    gap = F.lit(int(gap_minutes * C.MICROS_PER_MINUTE))
    ts = F.unix_micros(F.col("created_at"))
    b = rows.withColumn("__bucket", F.date_trunc(bucket, "created_at"))
    in_bucket = Window.partitionBy(user, "__bucket").orderBy(*ORDER)
    b = b.withColumn("__prev", F.lag(ts).over(in_bucket))
    inner_start = (F.col("__prev").isNotNull() & ((ts - F.col("__prev")) >= gap)).cast("int")
    b = b.withColumn("__inner", F.sum(inner_start).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Per (volunteer, bucket): first and last time, and session starts inside it.
    summary = b.groupBy(user, "__bucket").agg(
        F.min(ts).alias("__first"), F.max(ts).alias("__last"), F.max("__inner").alias("__n_inner"))
    across = Window.partitionBy(user).orderBy("__bucket")
    prev_last = F.lag("__last").over(across)
    summary = summary.withColumn(
        "__opens", (prev_last.isNull() | ((F.col("__first") - prev_last) >= gap)).cast("int"))
    summary = summary.withColumn("__starts", F.col("__opens") + F.col("__n_inner"))
    summary = summary.withColumn("__offset", F.coalesce(F.sum("__starts").over(
        across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    carried = ["__opens", "__offset"]
    if with_total:
        summary = summary.withColumn("user_sessions", F.sum("__starts").over(Window.partitionBy(user)).cast("int"))
        carried.append("user_sessions")
    joined = b.join(summary.select(user, "__bucket", *carried), [user, "__bucket"])
    return (joined.withColumn("session_number",
                              (F.col("__offset") + F.col("__opens") + F.col("__inner")).cast("int"))
                  .drop("__bucket", "__prev", "__inner", "__opens", "__offset"))


def with_duration_minutes(rows: DataFrame) -> DataFrame:
    """Add ``d``: browser finish minus start in minutes, unfiltered; NULL if unparsable."""
    t = C.with_metadata_times(rows)
    return (t.withColumn("d", C.duration_micros("started_at", "finished_at")
                         / F.lit(float(C.MICROS_PER_MINUTE))))


def _with_selected(totals: DataFrame, rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``totals`` with column ``name`` set to the median duration of ``rows``, found without gathering a group."""
    micros = rows.select(*keys, F.round(F.col("d") * C.MICROS_PER_MINUTE).cast("bigint").alias("__micros"))
    found = M.selected_medians(micros, keys, "__micros").withColumn("median", F.col("median") / F.lit(float(C.MICROS_PER_MINUTE)))
    return totals.join(found, keys, "left").withColumn(name, F.col("median")).select(*totals.columns)


def session_table(sessioned: DataFrame, user: str = "user_name", large: DataFrame | None = None) -> DataFrame:
    """One row per (volunteer, session): size, span, summed and median duration.

    ``large`` lists volunteers with very many rows. Their medians are selected in
    passes, so that no task holds all durations of a session.
    """
    total = [F.max("user_sessions").alias("user_sessions")] if "user_sessions" in sessioned.columns else []

    def table(rows: DataFrame, median: F.Column) -> DataFrame:
        return (rows.groupBy(user, "session_number")
                    .agg(F.count(F.lit(1)).alias("n_class"),
                         F.min("created_at").alias("session_start"),
                         F.max("created_at").alias("session_end"),
                         F.sum("d").alias("length_minutes"),
                         median.cast("double").alias("median_duration_minutes"), *total))

    if large is None:
        return table(sessioned, F.median("d"))
    needed = [c for c in (user, "session_number", "created_at", "d", "user_sessions") if c in sessioned.columns]
    rows = materialize(sessioned.select(*needed), "session_rows")
    theirs = rows.join(large, user, "left_semi")
    return table(rows.join(large, user, "left_anti"), F.median("d")).unionByName(
        _with_selected(table(theirs, F.lit(None)), theirs, [user, "session_number"], "median_duration_minutes"))


PROFILE_COLUMNS = [
    "user_name", "user_id", "n_class", "n_sessions", "n_days", "first_day", "last_day",
    "tdiff_firstlast_hours", "time_spent_classifying_total_minutes", "class_per_session_min",
    "class_per_session_max", "class_per_session_med", "class_per_session_mean",
    "class_length_mean_overall", "class_length_median_overall", "session_length_mean",
    "session_length_median", "session_length_min", "session_length_max", "which_session_longest",
    "mean_session_length_first2", "mean_session_length_last2", "mean_class_length_first2",
    "mean_class_length_last2", "class_count_session_list",
]


def user_session_profile(rows: DataFrame, gap_minutes: float = 60.0, large: DataFrame | None = None) -> DataFrame:
    """Per volunteer: sessions, time spent, session sizes and lengths, early versus late.

    Two aggregates joined on the volunteer: one over rows (partial
    aggregation makes the hot volunteer cheap), one over the much smaller
    session table. ``large`` lists volunteers with very many rows, whose median
    duration is selected in passes.
    """
    timed = with_duration_minutes(rows)
    sessioned = sessionize(timed, gap_minutes, with_total=True)
    # Exact copies share (created_at, id); the time value itself breaks that tie.
    first_key = F.struct("created_at", "classification_id", "started_at")
    last_key = F.struct("created_at", "classification_id", "finished_at")
    totals = [
        F.max(F.when(C.is_registered(), F.col("user_id"))).alias("user_id"),
        F.count(F.lit(1)).alias("n_class"),
        F.min(F.to_date("created_at")).alias("first_day"),
        F.max(F.to_date("created_at")).alias("last_day"),
        F.min_by("started_at", first_key).alias("__first_start"),
        F.max_by("finished_at", last_key).alias("__last_finish"),
        F.sum("d").alias("time_spent_classifying_total_minutes"),
        F.avg("d").alias("class_length_mean_overall")]
    median = "class_length_median_overall"
    if large is None:
        per_user = timed.groupBy("user_name").agg(*totals, F.median("d").cast("double").alias(median))
    else:
        theirs = timed.join(large, "user_name", "left_semi")
        others = timed.join(large, "user_name", "left_anti")
        per_user = others.groupBy("user_name").agg(*totals, F.median("d").cast("double").alias(median)).unionByName(
            _with_selected(theirs.groupBy("user_name").agg(*totals).withColumn(median, F.lit(None).cast("double")), theirs, ["user_name"], median))
    days = (timed.select("user_name", F.to_date("created_at").alias("day")).distinct()
                 .groupBy("user_name").agg(F.count(F.lit(1)).cast("int").alias("n_days")))
    sess = session_table(sessioned)
    n_sess = F.count(F.lit(1))
    longest_key = F.struct((-F.col("length_minutes")).alias("l"), F.col("session_number").alias("s"))
    first2 = F.col("session_number") <= 2
    last2 = F.col("session_number") > F.col("user_sessions") - 2
    per_sess = (sess.groupBy("user_name").agg(
        n_sess.cast("int").alias("n_sessions"),
        F.min("n_class").alias("class_per_session_min"),
        F.max("n_class").alias("class_per_session_max"),
        F.median("n_class").cast("double").alias("class_per_session_med"),
        F.avg("n_class").alias("class_per_session_mean"),
        F.avg("length_minutes").alias("session_length_mean"),
        F.median("length_minutes").cast("double").alias("session_length_median"),
        F.min("length_minutes").alias("session_length_min"),
        F.max("length_minutes").alias("session_length_max"),
        F.min_by("session_number", F.when(F.col("length_minutes").isNotNull(), longest_key))
         .cast("int").alias("which_session_longest"),
        F.max("user_sessions").alias("__n"),
        F.sum(F.when(first2, F.col("length_minutes"))).alias("__len_f"),
        F.sum(F.when(last2, F.col("length_minutes"))).alias("__len_l"),
        F.sum(F.when(first2, F.col("n_class"))).alias("__n_f"),
        F.sum(F.when(last2, F.col("n_class"))).alias("__n_l"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("session_number", "n_class"))),
                                 lambda s: s.getField("n_class").cast("string")), "; ")
         .alias("__sizes")))
    enough = F.col("__n") >= 4

    def early_late(expr):
        return F.when(enough, F.coalesce(expr, F.lit(0.0))).otherwise(F.lit(0.0))

    out = per_user.join(days, "user_name").join(per_sess, "user_name")
    return out.select(
        "user_name", "user_id", "n_class", "n_sessions", "n_days", "first_day", "last_day",
        ((F.unix_micros("__last_finish") - F.unix_micros("__first_start"))
         / F.lit(3600.0 * C.MICROS_PER_SECOND)).alias("tdiff_firstlast_hours"),
        "time_spent_classifying_total_minutes", "class_per_session_min", "class_per_session_max",
        "class_per_session_med", "class_per_session_mean", "class_length_mean_overall",
        "class_length_median_overall", "session_length_mean", "session_length_median",
        "session_length_min", "session_length_max", "which_session_longest",
        early_late(F.col("__len_f") / 2.0).alias("mean_session_length_first2"),
        early_late(F.col("__len_l") / 2.0).alias("mean_session_length_last2"),
        early_late(F.try_divide(F.col("__len_f"), F.col("__n_f"))).alias("mean_class_length_first2"),
        early_late(F.try_divide(F.col("__len_l"), F.col("__n_l"))).alias("mean_class_length_last2"),
        F.concat(F.lit("["), F.col("__sizes"), F.lit("]")).alias("class_count_session_list"))
