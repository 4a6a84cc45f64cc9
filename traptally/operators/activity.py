"""Activity over time: hourly classifications and active volunteers, registered versus anonymous."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C

COUNT_COLUMNS = ["n_class_total", "n_class_registered", "n_class_unregistered",
                 "n_users_total", "n_users_registered", "n_users_unregistered"]


def hourly_activity(rows: DataFrame) -> DataFrame:
    """Per active UTC hour [time_start, time_end): rows and distinct volunteers.

    Distinct volunteers are counted in two steps -- reduce to (hour, volunteer)
    with map-side combining, then count per hour -- so no row is replicated
    and no volunteer's history is gathered in one place.
    """
    per_user = (rows.withColumn("time_start", F.date_trunc("hour", "created_at"))
                    .groupBy("time_start", "user_name").agg(F.count(F.lit(1)).alias("n")))
    reg = C.is_registered()
    return (per_user.groupBy("time_start").agg(
                F.sum("n").alias("n_class_total"),
                F.sum(F.when(reg, F.col("n")).otherwise(0)).alias("n_class_registered"),
                F.sum(F.when(~reg, F.col("n")).otherwise(0)).alias("n_class_unregistered"),
                F.count(F.lit(1)).alias("n_users_total"),
                F.count_if(reg).alias("n_users_registered"),
                F.count_if(~reg).alias("n_users_unregistered"))
            .withColumn("time_end", F.col("time_start") + F.expr("INTERVAL 1 HOUR"))
            .select("time_start", "time_end", *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]))


def fill_silent_hours(hourly: DataFrame) -> DataFrame:
    """Add zero rows for silent hours between the first and last active hour.

    The hour spine is generated from the two bounds; its size is the span of
    the data in hours, independent of row volume.
    """
    spine = (hourly.agg(F.min("time_start").alias("lo"), F.max("time_start").alias("hi"))
                   .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("time_start")))
    return (spine.join(hourly.drop("time_end"), "time_start", "left")
                 .select("time_start", (F.col("time_start") + F.expr("INTERVAL 1 HOUR")).alias("time_end"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]))


def registered_share_bands(hourly: DataFrame, class_width: float = 25.0,
                           user_width: float = 5.0) -> DataFrame:
    """Registered share f of rows and of users with half-widths d = width / total.

    upper = min(d, 1 - f), lower = min(d, f); NULL when the total is 0.
    """
    out = hourly
    for kind, width in (("class", class_width), ("users", user_width)):
        total = F.col(f"n_{kind}_total").cast("double")
        f = F.try_divide(F.col(f"n_{kind}_registered").cast("double"), total)
        d = F.try_divide(F.lit(width), total)
        out = (out.withColumn(f"frac_{kind}_registered", f)
                  .withColumn(f"{kind}_band_upper", F.least(d, 1 - F.col(f"frac_{kind}_registered")))
                  .withColumn(f"{kind}_band_lower", F.least(d, F.col(f"frac_{kind}_registered"))))
    return out


def hourly_activity_report(rows: DataFrame) -> DataFrame:
    """Dense hourly series with registered shares and their bands."""
    return registered_share_bands(fill_silent_hours(hourly_activity(rows)))


def approx_hourly_distinct_users(rows: DataFrame, lg_k: int = 14) -> DataFrame:
    """Hourly rows with an HLL-sketch estimate of distinct volunteers.

    The sketch keeps a fixed-size state per hour whatever the volume (relative
    standard error near 0.8% at lg_k 14, exact while an hour is small), so this
    scales where exact distinct counting needs an (hour, volunteer) shuffle.
    """
    return (rows.groupBy(F.date_trunc("hour", "created_at").alias("time_start"))
                .agg(F.count(F.lit(1)).alias("n_class"),
                     F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("approx_users")))


def concurrent_volunteers(sessions: DataFrame) -> DataFrame:
    """Per UTC hour, the largest number of volunteers active at one moment and the mean number.

    ``sessions`` has ``session_start`` and ``session_end``, both moments included. Each
    session is cut at full hours, so every hour can count its own starts and ends
    in order: nothing is carried from one hour to the next. Moments at which nothing
    changes the number are added up first. ``peak_at`` is the first moment of the peak.
    Silent hours between the first and the last have 0.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(F.date_trunc("hour", "session_start"), F.date_trunc("hour", "session_end"), hour)
    first, last, begin = F.unix_micros("session_start"), F.unix_micros("session_end"), F.unix_micros("time_start")
    length = 3600 * C.MICROS_PER_SECOND
    parts = (sessions.select("session_start", "session_end", F.explode(hours).alias("time_start"))
                     .select("time_start", F.greatest(first, begin).alias("from"), F.least(last, begin + length).alias("to")))
    # times are whole microseconds, so a volunteer is gone one after the last moment
    changes = parts.select("time_start", (F.col("to") - F.col("from")).alias("active"), F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change")), F.struct((F.col("to") + 1).alias("at"), F.lit(-1).alias("change")))).alias("c"))
    moments = changes.groupBy("time_start", F.col("c.at").alias("at")).agg(
        F.sum("c.change").alias("change"), F.sum(F.when(F.col("c.change") == 1, F.col("active"))).alias("active"))
    present = F.sum("change").over(Window.partitionBy("time_start").orderBy("at"))
    peaks = moments.withColumn("present", present).groupBy("time_start").agg(
        F.max(F.struct("present", (-F.col("at")).alias("sooner"))).alias("peak"), F.sum("active").alias("active"))
    spine = (peaks.agg(F.min("time_start").alias("lo"), F.max("time_start").alias("hi"))
                  .select(F.explode(F.sequence("lo", "hi", hour)).alias("time_start")))
    return spine.join(peaks, "time_start", "left").select(
        "time_start", (F.col("time_start") + hour).alias("time_end"), F.coalesce("peak.present", F.lit(0)).cast("bigint").alias("peak_volunteers"),
        F.coalesce(F.timestamp_micros(-F.col("peak.sooner")), "time_start").alias("peak_at"),
        (F.coalesce("active", F.lit(0)) / F.lit(float(length))).alias("mean_volunteers"))
