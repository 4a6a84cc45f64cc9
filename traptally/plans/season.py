"""Season vote jobs: publish a season's flat votes and run plurality consensus on them,
and the same consensus on the survey workflow's marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.operators import dedup as D
from traptally.operators import detections
from traptally.operators import flatten as X
from traptally.operators import occupancy as O
from traptally.operators import plurality as P
from traptally.operators import scope as S
from traptally.session import materialize
from traptally.sources import files, tables


def publish_season_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condensed, pseudonymised vote lines of the season file."""
    return P.condense_season_votes(tables.season_votes(spark, data_dir))


def user_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private volunteer name to pseudonym map of the season file."""
    return P.user_hash_lookup(tables.season_votes(spark, data_dir))


def write_published_season(spark: SparkSession, data_dir: str, public_dir: str,
                           private_dir: str) -> None:
    """Write the condensed votes as fully quoted CSV, and the private lookup elsewhere."""
    files.write_csv(publish_season_votes(spark, data_dir), public_dir, quote_all=True)
    files.write_csv(user_hash_lookup(spark, data_dir), private_dir, quote_all=True)


def season_plurality_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plurality consensus per subject of the published season.

    The condensed votes are aggregated in several ways, so they are written once.
    """
    return P.season_plurality(materialize(publish_season_votes(spark, data_dir), "condensed_votes"))


def _captures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Photographed subjects and their consensus species, each written once for the joins that follow."""
    subjects = detections.captured_subjects(tables.season_votes(spark, data_dir))
    winners = season_plurality_consensus(spark, data_dir).select("subject_code", "species", "species_count_median")
    return materialize(subjects, "captured_subjects"), materialize(winners, "season_winners")


def site_detection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, site and species: found, not found or nothing seen, day by day, for occupancy models."""
    return detections.detection_history(*_captures(spark, data_dir))


def site_occupancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and species: the share of sites it occupies and the daily chance to detect it there."""
    return O.occupancy_estimates(site_detection_history(spark, data_dir))


def write_occupancy(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the occupancy estimates as one CSV file below ``out_dir``; there is one row per season and species."""
    files.write_csv(site_occupancy_model(spark, data_dir).coalesce(1), out_dir)


def species_detection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent detections: photos of a species at a site less than 30 minutes apart count as one."""
    return detections.detection_events(*_captures(spark, data_dir))


def write_detections(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the detection histories and events as Parquet tables below ``out_dir``."""
    captures = _captures(spark, data_dir)
    detections.detection_history(*captures).write.parquet(f"{out_dir}/site_detection_history")
    detections.detection_events(*captures).write.parquet(f"{out_dir}/species_detection_events")


def eligible_season_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season 8 lines without the tutorial subject or blank-retired subjects."""
    return S.eligible_season_votes(tables.season_votes(spark, data_dir), "8", "CTE0000001")


def plurality_from_survey_marks(spark: SparkSession, data_dir: str,
                                workflow_id: int = 4471, version: str = "52.10") -> DataFrame:
    """Plurality consensus on survey marks of one workflow version (live, deduplicated)."""
    cls = tables.classifications(spark, data_dir)
    rows = D.keep_first(S.live_only(S.scope_exact(cls, workflow_id, version)), D.PAIR_KEY)
    votes = P.survey_marks_as_votes(X.survey_marks(rows))
    out = P.plurality_consensus(votes, "subject_id")
    return out.select("subject_id", *[c for c in out.columns if c != "subject_id"]).withColumn(
        "number_of_votes", F.col("number_of_votes").cast("bigint"))
