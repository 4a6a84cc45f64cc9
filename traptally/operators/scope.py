"""Row filters: workflow scope, live-project rows, plausible durations, season votes.

All are plain ``filter`` calls on columns Spark can push towards the scan;
JSON is parsed only for the rows and fields a filter needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally.functions import columns as C


def scope_major(cls: DataFrame, workflow_id: int | None = 4471,
                major: int | None = 52) -> DataFrame:
    """Rows of one workflow and one major version; either filter may be None.

    A version that is not ``int.int`` fails a major filter.
    """
    cond = F.lit(True)
    if workflow_id is not None:
        cond = cond & (F.col("workflow_id") == F.lit(workflow_id))
    if major is not None:
        cond = cond & (C.version_major() == F.lit(major))
    return cls.filter(cond)


def scope_exact(cls: DataFrame, workflow_id: int = 4471, version: str = "52.10") -> DataFrame:
    """Rows of one workflow and one full ``major.minor`` version, compared as integers."""
    major_s, minor_s = version.split(".")
    return cls.filter((F.col("workflow_id") == F.lit(workflow_id))
                      & (C.version_major() == F.lit(int(major_s)))
                      & (C.version_minor() == F.lit(int(minor_s))))


def live_only(cls: DataFrame) -> DataFrame:
    """Rows classified while the project was live (``live_project`` exactly true)."""
    return cls.filter(C.live_flag())


def count_not_live(cls: DataFrame) -> DataFrame:
    """One row: how many rows ``live_only`` removes, and how many it keeps."""
    live = C.live_flag()
    return cls.agg(F.count_if(~live).alias("n_removed"), F.count_if(live).alias("n_kept"))


def valid_durations(cls: DataFrame, max_minutes: float = 30.0) -> DataFrame:
    """Rows whose browser duration d satisfies 0 < d < max_minutes (both strict).

    Adds ``duration_seconds``; rows with a missing or unparsable time are dropped.
    """
    timed = C.with_metadata_times(cls)
    micros = C.duration_micros("started_at", "finished_at")
    return (timed.withColumn("__d", micros)
                 .filter((F.col("__d") > 0) & (F.col("__d") < F.lit(int(max_minutes * C.MICROS_PER_MINUTE))))
                 .withColumn("duration_seconds", F.col("__d") / F.lit(float(C.MICROS_PER_SECOND)))
                 .drop("__d", "started_at", "finished_at", "live_project"))


BLANK_RETIREMENTS = ("blank", "blank_consensus", "consensus_blank")


def eligible_season_votes(votes: DataFrame, season: str = "8",
                          tutorial_subject: str = "CTE0000001",
                          blank_reasons=BLANK_RETIREMENTS) -> DataFrame:
    """Vote lines fit for plurality consensus: one season, no tutorial, no blank-retired subject."""
    reason = F.col("retire_reason")
    return votes.filter((F.col("season") == F.lit(season))
                        & (F.col("subject_code") != F.lit(tutorial_subject))
                        & (reason.isNull() | ~reason.isin(*blank_reasons)))


def filter_choice(marks: DataFrame, choice: str | None = None, drop_blank: bool = False,
                  blank: str = "NOTHINGHERE") -> DataFrame:
    """Marks of one species, or (with ``drop_blank``) every non-blank mark."""
    out = marks
    if choice is not None:
        out = out.filter(F.col("choice") == F.lit(choice))
    if drop_blank:
        out = out.filter(F.col("choice").isNull() | (F.col("choice") != F.lit(blank)))
    return out
