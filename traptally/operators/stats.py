"""Project-wide engagement statistics over cleaned classifications.

Distinct counts are computed as two-level aggregates (first per key and
value, then per key) rather than ``countDistinct`` with several distinct
arguments, which would make Spark replicate every row once per argument.
One-row results are combined by a union and a per-column ``max`` instead of
joins, so no plan ever needs a nested-loop or cartesian join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C

DAY_SECONDS = 86_400.0


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row, without a join."""
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return union.agg(*[F.max(c).alias(c) for c in cols])


def user_class_counts(rows: DataFrame) -> DataFrame:
    """Classifications per volunteer (exact name) with the registered flag."""
    return (rows.groupBy("user_name").agg(F.count(F.lit(1)).alias("n_class"))
                .withColumn("is_registered", C.is_registered()))


def gini(counts: DataFrame, value: str = "n_class") -> DataFrame:
    """Gini coefficient of per-user counts, exactly: sum |xi - xj| / (2 n^2 mean).

    Users are first reduced to (value, frequency) pairs, so the ordered
    window that ranks values sees only distinct count values -- a table
    bounded by the largest count, not by the number of users. With c the
    number of users below value v and f its frequency, the pair sum is
    2 * sum v f (2c + f - n), hence G = sum v f (2c + f - n) / (n * total).
    """
    vf = counts.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("f"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    term = (vf.withColumn("c", F.coalesce(F.sum("f").over(w), F.lit(0)))
              .withColumn("n", F.sum("f").over(Window.partitionBy()))
              .select(((F.col("v") * F.col("f")).cast("decimal(19,0)")
                       * (2 * F.col("c") + F.col("f") - F.col("n")).cast("decimal(19,0)")).alias("t"),
                      (F.col("v") * F.col("f")).alias("vf"), "f"))
    agg = term.agg(F.sum("t").alias("t"), F.sum("f").cast("bigint").alias("n_users"),
                   F.sum("vf").cast("bigint").alias("n_class"))
    pairs = F.col("n_users").cast("decimal(19,0)") * F.col("n_class").cast("decimal(19,0)")
    return agg.select("n_users", "n_class",
                      F.try_divide(F.col("t").cast("double"), pairs.cast("double")).alias("gini"))


def distribution_stats(counts: DataFrame, prefix: str, value: str = "count",
                       with_n: str | None = None) -> DataFrame:
    """Mean, interpolated median, min and max of a count column, as one row."""
    v = F.col(value)
    n = [F.count(F.lit(1)).alias(with_n)] if with_n else []
    return counts.agg(*n, F.avg(v).alias(f"{prefix}_mean"),
                      F.median(v).cast("double").alias(f"{prefix}_median"),
                      F.min(v).cast("bigint").alias(f"{prefix}_min"),
                      F.max(v).cast("bigint").alias(f"{prefix}_max"))


def project_statistics(scoped: DataFrame, kept: DataFrame) -> DataFrame:
    """The one-row project report from scoped rows and their kept (clean) rows."""
    live = C.live_flag()
    scope_counts = scoped.agg(F.count(F.lit(1)).alias("n_scoped"),
                              F.count_if(~live).alias("n_not_live"),
                              F.count_if(live).alias("__n_live"))
    rows = kept.withColumn("subject", C.subject_id()).withColumn("reg", C.is_registered())
    totals = rows.agg(F.count(F.lit(1)).alias("n_class"),
                      F.count_if("reg").alias("n_class_registered"),
                      F.count_if(~F.col("reg")).alias("n_class_anonymous"),
                      F.to_date(F.min("created_at")).alias("first_day"),
                      F.to_date(F.max("created_at")).alias("last_day"),
                      F.max("classification_id").alias("max_classification_id"))
    ips = (rows.select("user_ip").filter(F.col("user_ip").isNotNull()).distinct()
              .agg(F.count(F.lit(1)).alias("n_ips")))
    per_subject = rows.filter(F.col("subject").isNotNull()).groupBy("subject").count()
    subj = distribution_stats(per_subject, "subject_class", with_n="n_subjects")
    per_user = rows.groupBy("user_name").agg(F.count(F.lit(1)).alias("count"),
                                             F.first("reg").alias("reg"))
    users = per_user.agg(F.count(F.lit(1)).alias("n_users"),
                         F.count_if("reg").alias("n_users_registered"),
                         F.count_if(~F.col("reg")).alias("n_users_anonymous"))
    ustats = distribution_stats(per_user, "user_class")
    g = gini(per_user, "count").select("gini")
    out = combine_rows(scope_counts, totals, ips, subj, users, ustats, g)
    return out.select(
        "n_scoped", "n_not_live",
        (F.col("__n_live") - F.col("n_class")).alias("n_duplicates"),
        "n_class", "n_subjects", "n_users", "n_users_registered", "n_users_anonymous",
        "n_class_registered", "n_class_anonymous", "n_ips", "first_day", "last_day",
        "max_classification_id", "subject_class_mean", "subject_class_median", "subject_class_min",
        "subject_class_max", "user_class_mean", "user_class_median", "user_class_min",
        "user_class_max", F.coalesce("gini", F.when(F.col("n_users") > 0, F.lit(0.0))).alias("gini"))


def user_count_histogram(counts: DataFrame) -> DataFrame:
    """Users per observed count value, for all users and for registered users."""
    all_users = counts.groupBy("n_class").agg(F.count(F.lit(1)).alias("n_users"))
    registered = (counts.filter("is_registered").groupBy("n_class")
                        .agg(F.count(F.lit(1)).alias("n_users")))
    return (all_users.select(F.lit("all").alias("user_group"), "n_class", "n_users")
            .unionByName(registered.select(F.lit("registered").alias("user_group"), "n_class", "n_users")))


def user_count_stats(counts: DataFrame) -> DataFrame:
    """Min, max, mean and median of per-user counts for all, registered and anonymous users."""
    grouped = (counts.withColumn("user_group", F.when(F.col("is_registered"), F.lit("registered"))
                                                .otherwise(F.lit("anonymous")))
                     .rollup("user_group")
                     .agg(F.count(F.lit(1)).alias("n_users"), F.min("n_class").alias("min"),
                          F.max("n_class").alias("max"), F.avg("n_class").alias("mean"),
                          F.median("n_class").cast("double").alias("median")))
    return grouped.withColumn("user_group", F.coalesce("user_group", F.lit("all")))


def leaderboard(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n most prolific users; ties broken by name in binary order."""
    top = counts.orderBy(F.col("n_class").desc(), F.col("user_name").asc()).limit(n)
    w = Window.orderBy(F.col("n_class").desc(), F.col("user_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_name", "n_class")


def effort_summary(rows: DataFrame, max_minutes: float = 30.0) -> DataFrame:
    """Volunteer effort from plausible durations, with extrapolated full-time years."""
    timed = C.with_metadata_times(rows).withColumn("__d", C.duration_micros("started_at", "finished_at"))
    valid = (F.col("__d") > 0) & (F.col("__d") < F.lit(int(max_minutes * C.MICROS_PER_MINUTE)))
    secs = F.when(valid, F.col("__d") / F.lit(float(C.MICROS_PER_SECOND)))
    agg = timed.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(valid).alias("n_valid"),
                    F.sum(secs).alias("__sum_s"), F.avg(secs).alias("mean_seconds"),
                    F.median(secs).cast("double").alias("median_seconds"))
    total_days = F.col("__sum_s") / F.lit(DAY_SECONDS)
    extrapolated = F.col("n_rows") * (F.col("mean_seconds") / F.lit(DAY_SECONDS)) / F.lit(365.0)
    return agg.select(
        "n_rows", "n_valid",
        F.try_divide(F.col("n_valid").cast("double"), F.col("n_rows")).alias("frac_valid"),
        total_days.alias("total_days"), (total_days / F.lit(365.0)).alias("total_years"),
        "mean_seconds", "median_seconds", extrapolated.alias("extrapolated_years"),
        (extrapolated * F.lit(168.0) / F.lit(40.0)).alias("fte_years"))


def subject_coverage(rows: DataFrame) -> DataFrame:
    """Classifications per photo: count of photos, mean, median, min and max."""
    per_subject = (rows.select(C.subject_id().alias("subject")).filter(F.col("subject").isNotNull())
                       .groupBy("subject").count())
    return per_subject.agg(F.count(F.lit(1)).alias("n_subjects"),
                           F.avg("count").alias("mean_per_subject"),
                           F.median("count").cast("double").alias("median_per_subject"),
                           F.min("count").alias("min_per_subject"),
                           F.max("count").alias("max_per_subject"))


def _day_spine(days: DataFrame, day: str = "day") -> DataFrame:
    bounds = days.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(day))


def daily_activity(rows: DataFrame) -> DataFrame:
    """Per UTC day (silent days filled): rows, active users, new users, registered users."""
    per_user_day = (rows.withColumn("day", F.to_date("created_at"))
                        .groupBy("day", "user_name").agg(F.count(F.lit(1)).alias("n")))
    daily = per_user_day.groupBy("day").agg(
        F.sum("n").alias("n_class"), F.count(F.lit(1)).alias("n_users"),
        F.count_if(C.is_registered()).alias("n_registered_users"))
    first = (per_user_day.groupBy("user_name").agg(F.min("day").alias("day"))
                         .groupBy("day").agg(F.count(F.lit(1)).alias("n_new_users")))
    spine = _day_spine(daily)
    return (spine.join(daily, "day", "left").join(first, "day", "left")
                 .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_class", "n_users", "n_new_users", "n_registered_users")]))


def retention_cohorts(rows: DataFrame) -> DataFrame:
    """Weekly retention by cohort week (weeks start Monday 00:00 UTC), zero-filled."""
    weeks = rows.select("user_name", F.to_date(F.date_trunc("week", "created_at")).alias("week")).distinct()
    cohort = weeks.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(cohort, "user_name")
                   .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                            .alias("week_offset"))
                   .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    # The last active week is the latest (cohort, offset) cell; that table holds
    # at most weeks x weeks cells, so a global window over it is cheap.
    last = F.max(F.date_add("cohort_week", F.col("week_offset") * 7)).over(Window.partitionBy())
    spine = (active.withColumn("last_week", last)
                   .groupBy("cohort_week").agg(F.max("last_week").alias("last_week"))
                   .join(sizes, "cohort_week")
                   .select("cohort_week", "cohort_size",
                           F.explode(F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7)
                                                .cast("int"))).alias("week_offset")))
    return (spine.join(active, ["cohort_week", "week_offset"], "left")
                 .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                         F.col("cohort_size").cast("bigint").alias("cohort_size"),
                         F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active")))


def workflow_versions_present(cls: DataFrame) -> DataFrame:
    """Distinct workflow ids and version texts with row counts and time range."""
    return (cls.groupBy("workflow_id", "workflow_version")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.min("created_at").alias("first_created_at"),
                    F.max("created_at").alias("last_created_at"))
               .select("workflow_id", "workflow_version", C.version_major().alias("version_major"),
                       C.version_minor().alias("version_minor"), "n_rows",
                       "first_created_at", "last_created_at"))

