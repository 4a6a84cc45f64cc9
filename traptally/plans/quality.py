"""Quality and audit jobs built on the consensus marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.operators import accounts as AC
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import error_rates as ER
from traptally.operators import flatten as X
from traptally.operators import plurality as P
from traptally.operators import quality as Q
from traptally.operators import scope as S
from traptally.plans import consensus as PC
from traptally.plans import flatten as PF
from traptally.session import materialize
from traptally.sources import tables

WORKFLOW_ID = 4471
MAJOR = 52
VERSION = "52.10"


def camera_species_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos per camera and consensus species, with mean support and ties."""
    marks = PC._marks(spark, data_dir)
    cons = K.species_consensus(marks)
    with_images = cons.join(PC.subject_image_catalog(spark, data_dir).select("subject_id", "camera_id"),
                            "subject_id", "left")
    return Q.camera_species_detections(with_images)


def user_consensus_agreement(spark: SparkSession, data_dir: str, min_votes: int = 3) -> DataFrame:
    """Per volunteer: share of marks matching the photo's consensus species."""
    marks = PC._marks(spark, data_dir)
    return Q.user_consensus_agreement(marks, K.species_consensus(marks), min_votes)


def _clean(spark, data_dir):
    return D.dedup_first_in_scope(tables.classifications(spark, data_dir), WORKFLOW_ID, MAJOR)


def gold_standard_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per volunteer: share of gold photos where their species set equals the gold set."""
    return Q.gold_standard_agreement(_clean(spark, data_dir))


def retirement_consensus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform retirement versus volunteer consensus per survey photo."""
    rows = D.dedup_then_scope(tables.classifications(spark, data_dir), WORKFLOW_ID, VERSION)
    cons = K.species_consensus(X.survey_marks(rows))
    return Q.retirement_consensus_audit(tables.subjects(spark, data_dir), rows, cons, WORKFLOW_ID)


def unretired_subject_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active survey photos per upload batch with their classification counts."""
    return Q.unretired_subject_backlog(tables.subjects(spark, data_dir), _clean(spark, data_dir), WORKFLOW_ID)


def reliability_weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus with votes weighted by volunteer reliability, iterated to a fixed point."""
    return Q.reliability_weighted_consensus(spark, PC._marks(spark, data_dir))


def _skill(clean: DataFrame, marks: DataFrame) -> DataFrame:
    gold = (Q.choice_sets(clean.filter(F.coalesce("gold_standard", F.lit(False))))
             .groupBy("subject_id")
             .agg(F.min_by("choice_set", F.struct("classification_id", "created_at")).alias("__gold")))
    return Q.volunteer_skill(marks, Q.truth_labels(gold, K.species_consensus(marks)))


def volunteer_skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per volunteer and true species: confusion counts, smoothed choice probabilities, accuracy.

    Truth labels are the expert gold-standard sets where a photo has them,
    else the volunteers' consensus.
    """
    return _skill(_clean(spark, data_dir), PC._marks(spark, data_dir))


def score_new_classifications(spark: SparkSession, data_dir: str, split: str = "2025-05-01 00:00:00 UTC") -> DataFrame:
    """Species marks made from ``split`` on, scored by the volunteer's earlier marks of that species.

    The record of each volunteer is learned from earlier rows alone and saved,
    then joined to the new rows, so a new row never changes another's score.
    Repeats are removed over all rows first.
    """
    rows = materialize(D.dedup_then_scope(tables.classifications(spark, data_dir), WORKFLOW_ID, VERSION), "unique_rows")
    is_past = F.col("created_at") < F.lit(split).cast("timestamp")
    past = rows.filter(is_past)
    records = materialize(Q.species_records(_skill(S.live_only(past), X.survey_marks(past))), "volunteer_records")
    return Q.score_choices(X.survey_marks(rows.filter(~is_past)), records)


def consensus_gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: recall, precision and support of the multi-species consensus against expert answers."""
    cls = tables.classifications(spark, data_dir)
    rows = D.keep_first(S.live_only(S.scope_exact(cls, WORKFLOW_ID, VERSION)), D.PAIR_KEY)
    marks = materialize(X.survey_marks(rows, ["gold_standard"]), "validation_marks")
    volunteers = marks.filter(~F.coalesce("gold_standard", F.lit(False)))
    return Q.consensus_validation(marks, P.plurality_consensus(P.survey_marks_as_votes(volunteers), "subject_id"))


def retirement_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every n: on how many photos the first n classifications already give the final species."""
    rows = D.dedup_then_scope(tables.classifications(spark, data_dir), WORKFLOW_ID, VERSION)
    return K.retirement_limits(X.survey_marks(rows, ["created_at"]))


def volunteer_mark_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live mark of the survey, all versions, with the chance that it is right.

    Volunteers' records come from the labelled photos of ``volunteer_skill_model``.
    """
    live = S.live_only(S.scope_major(tables.classifications(spark, data_dir), WORKFLOW_ID, None))
    marks = X.survey_marks(live).select("classification_id", "subject_id", "user_name", "mark_index", "choice")
    return Q.score_marks(marks, volunteer_skill_model(spark, data_dir))


def repeat_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of choice-list sizes and counts of multi-mark and agreeing repeat pairs."""
    return Q.repeat_audit_summary(PF.repeat_classification_audit(spark, data_dir))


def _unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.dedup_then_scope(tables.classifications(spark, data_dir), WORKFLOW_ID, VERSION)


def same_answer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that share ten photos or more and answer at least 80% of them alike."""
    return AC.same_answer_accounts(AC.answer_keys(_unique_rows(spark, data_dir)))


def error_rate_consensus(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """The most probable species of each photo, given how every volunteer mistakes one species for another."""
    votes = materialize(ER.distinct_votes(_unique_rows(spark, data_dir)), "distinct_votes")
    truth, _, choices = ER.learn_error_rates(votes, rounds)
    return ER.most_probable(truth, votes, choices)


def write_error_rates(spark: SparkSession, data_dir: str, out_dir: str, rounds: int = 20) -> DataFrame:
    """Write the consensus and each volunteer's error rates below ``out_dir``.

    Returns on how many photos with an expert's answer this consensus and the plain
    majority name a species that the expert saw.
    """
    rows = materialize(_unique_rows(spark, data_dir), "unique_rows")
    votes = materialize(ER.distinct_votes(rows), "distinct_votes")
    truth, rates, choices = ER.learn_error_rates(votes, rounds)
    ER.most_probable(truth, votes, choices).write.parquet(f"{out_dir}/error_rate_consensus")
    ER.error_rate_table(rates, choices).write.parquet(f"{out_dir}/error_rates")
    learned = spark.read.parquet(f"{out_dir}/error_rate_consensus")
    return ER.expert_comparison(rows, {"error rates": learned, "majority": K.species_consensus(X.survey_marks(rows))})
