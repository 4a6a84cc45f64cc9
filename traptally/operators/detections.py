"""Where and when species were photographed: detection histories and independent detections.

Both start from one row per photographed subject (its season, site and capture
time) and the species that the plurality consensus gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def captured_subjects(votes: DataFrame) -> DataFrame:
    """Season, site and earliest valid capture time of each subject, read as UTC.

    A subject takes the smallest text of its vote lines. Subjects with an empty
    site or without a valid ``YYYY-MM-DD HH:MM:SS`` time are left out.
    """
    listed = votes.groupBy("subject_code").agg(*[F.min(c).alias(c) for c in ("season", "site", "capture_timestamps")])
    valid = F.filter(F.split("capture_timestamps", ";"), lambda t: t.rlike(TIME_PATTERN) & t.try_cast("timestamp_ntz").isNotNull())
    text = F.array_min(valid)
    return (listed.select("subject_code", "season", "site", text.alias("__text"))
                  .filter((F.col("site") != "") & F.col("__text").isNotNull())
                  .select("subject_code", "season", "site", F.substring("__text", 1, 10).cast("date").alias("capture_day"),
                          F.concat("__text", F.lit(" UTC")).cast("timestamp").alias("captured_at")))


def detection_history(subjects: DataFrame, winners: DataFrame) -> DataFrame:
    """Per season, site and species one entry a day: 1 found, 0 only others seen, NULL nothing seen.

    Every site of a season is listed with every species found anywhere in that
    season. Days run from the season's first capture to its last. Days without
    photos are laid out once per site, then marked with the few days on which
    the species was found.
    """
    span = subjects.groupBy("season").agg(F.min("capture_day").alias("__from"), F.max("capture_day").alias("__to"))
    active = subjects.groupBy("season", "site").agg(F.collect_set("capture_day").alias("__active"))
    days = F.transform(F.sequence("__from", "__to"), lambda day: F.when(F.array_contains("__active", day), F.lit(0)))
    sites = active.join(span, "season").select("season", "site", "__from", days.alias("__days"))
    found = (subjects.join(winners.select("subject_code", "species"), "subject_code")
                     .groupBy("season", "site", "species").agg(F.collect_set("capture_day").alias("__found")))
    pairs = sites.join(found.select("season", "species").distinct(), "season").join(found, ["season", "site", "species"], "left")
    at = F.transform(F.coalesce("__found", F.array().cast("array<date>")), lambda day: F.date_diff(day, F.col("__from")))
    return (pairs.withColumn("__at", at)
                 .select("season", "site", "species",
                         F.size(F.filter("__days", lambda d: d.isNotNull())).alias("n_days_active"),
                         F.size("__at").alias("n_days_detected"),
                         F.transform("__days", lambda d, i: F.when(F.array_contains("__at", i), F.lit(1)).otherwise(d)).alias("history")))


def detection_events(subjects: DataFrame, winners: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Photos of a species at a site merged into events, split by gaps of ``gap_minutes`` or more.

    Subjects are first reduced to one row per capture time, so bursts of photos
    are combined before they are shuffled and sorted.
    """
    key = ["season", "site", "species"]
    times = (subjects.join(winners.select("subject_code", "species", C.bin_rank("species_count_median").alias("__count")), "subject_code")
                     .groupBy(*key, "captured_at").agg(F.count(F.lit(1)).alias("__n"), F.max("__count").alias("__count")))
    w = Window.partitionBy(*key).orderBy("captured_at")
    gap = F.unix_seconds("captured_at") - F.unix_seconds(F.lag("captured_at").over(w))
    return (times.withColumn("__start", F.when(gap < gap_minutes * 60, 0).otherwise(1))
                 .withColumn("__event", F.sum("__start").over(w))
                 .groupBy(*key, "__event")
                 .agg(F.min("captured_at").alias("event_start"), F.max("captured_at").alias("event_end"),
                      F.sum("__n").alias("n_subjects"), C.rank_bin(F.max("__count")).alias("max_count"))
                 .drop("__event"))
