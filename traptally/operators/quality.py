"""Label quality and audit operators: repeat audits, agreement with consensus and
gold standard, retirement checks, backlog, and reliability-weighted consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import flatten as X
from traptally.session import materialize


def repeat_classification_audit(rows: DataFrame) -> DataFrame:
    """(subject, volunteer) pairs with two or more distinct classifications, and their choices.

    Each row's choices are computed in place (a projection), exact repeated
    rows collapse per classification id, and only these short lists cross
    the two shuffles. Pairs are tiny groups, so gathering their choices is
    bounded.
    """
    per_id = (rows.select(C.subject_id().alias("subject_id"), "user_name", "classification_id",
                          X.survey_choices().alias("__c"))
                  .groupBy("subject_id", "user_name", "classification_id").agg(F.min("__c").alias("__c")))
    pairs = (per_id.groupBy("subject_id", "user_name")
                   .agg(F.count(F.lit(1)).alias("n_classifications"),
                        F.sort_array(F.flatten(F.collect_list("__c"))).alias("choices"))
                   .filter(F.col("n_classifications") >= 2))
    return pairs.select("subject_id", "user_name", "n_classifications", "choices",
                        F.size("choices").cast("int").alias("n_marks"),
                        (F.size(F.array_distinct("choices")) == 1).alias("all_agree"))


def repeat_audit_summary(audit: DataFrame) -> DataFrame:
    """Range of choice-list sizes, pairs with several marks, and agreeing pairs."""
    return audit.agg(F.min("n_marks").alias("min_marks"), F.max("n_marks").alias("max_marks"),
                     F.count(F.lit(1)).alias("n_pairs"),
                     F.count_if(F.col("n_marks") > 1).alias("n_pairs_several_marks"),
                     F.count_if("all_agree").alias("n_pairs_agreeing"))


def camera_species_detections(with_images: DataFrame) -> DataFrame:
    """Per (camera, consensus species): photos detected, mean support, tied photos."""
    return (with_images.groupBy("camera_id", "species")
                       .agg(F.count(F.lit(1)).alias("n_subjects"),
                            F.avg("frac_votes_for_species").alias("mean_support"),
                            F.count_if(F.col("n_tied") > 1).alias("n_tied_subjects")))


def user_consensus_agreement(marks: DataFrame, consensus: DataFrame, min_votes: int = 3) -> DataFrame:
    """Per volunteer: marks on well-voted photos and how many match the consensus species."""
    c = consensus.filter(F.col("num_classifications") >= min_votes).select(
        "subject_id", F.col("species").alias("__winner"))
    return (marks.join(c, "subject_id")
                 .groupBy("user_name")
                 .agg(F.count(F.lit(1)).alias("n_marks"),
                      F.count_if(F.col("choice") == F.col("__winner")).alias("n_agree"))
                 .withColumn("agreement", F.col("n_agree") / F.col("n_marks")))


def choice_sets(rows: DataFrame) -> DataFrame:
    """Per classification row: the sorted distinct survey choices (empty when none), in place."""
    return rows.select("classification_id", "user_name", "gold_standard", "created_at",
                       C.subject_id().alias("subject_id"),
                       F.array_sort(F.array_distinct(X.survey_choices())).alias("choice_set"))


def gold_standard_agreement(rows: DataFrame) -> DataFrame:
    """Per volunteer: non-gold rows on gold photos and how many match the gold answer exactly."""
    sets = choice_sets(rows)
    is_gold = F.coalesce(F.col("gold_standard"), F.lit(False))
    gold = (sets.filter(is_gold)
                .groupBy("subject_id")
                .agg(F.min_by("choice_set", F.struct("classification_id", "created_at")).alias("__gold")))
    return (sets.filter(~is_gold).join(gold, "subject_id")
                .groupBy("user_name")
                .agg(F.count(F.lit(1)).alias("n_gold_subjects"),
                     F.count_if(F.col("choice_set") == F.col("__gold")).alias("n_exact"))
                .withColumn("accuracy", F.col("n_exact") / F.col("n_gold_subjects")))


def retirement_consensus_audit(subjects: DataFrame, rows: DataFrame, consensus: DataFrame,
                               workflow_id: int = 4471, blank: str = X.BLANK_CHOICE,
                               blank_support: float = 0.8) -> DataFrame:
    """Per survey subject: classifications before/after retirement and conflicts with consensus."""
    subj = subjects.filter(F.col("workflow_id") == F.lit(workflow_id)).select(
        "subject_id", "retired_at", "retirement_reason")
    timing = (rows.select(C.subject_id().alias("subject_id"), "created_at")
                  .join(subj.select("subject_id", "retired_at"), "subject_id")
                  .groupBy("subject_id")
                  .agg(F.count_if(F.col("retired_at").isNull() | (F.col("created_at") <= F.col("retired_at")))
                        .alias("n_before"),
                       F.count_if(F.col("created_at") > F.col("retired_at")).alias("n_after")))
    c = consensus.select("subject_id", F.col("species").alias("consensus_species"), "frac_votes_for_species")
    out = subj.join(timing, "subject_id", "left").join(c, "subject_id", "left")
    conflict = (F.when(F.col("consensus_species").isNull(), F.lit(None).cast("boolean"))
                 .otherwise(((F.col("retirement_reason") == "nothing_here")
                             & (F.col("consensus_species") != F.lit(blank)))
                            | ((F.col("consensus_species") == F.lit(blank))
                               & (F.col("frac_votes_for_species") >= blank_support)
                               & F.col("retired_at").isNull())))
    return out.select("subject_id", "retired_at", "retirement_reason",
                      F.coalesce("n_before", F.lit(0)).alias("n_before"),
                      F.coalesce("n_after", F.lit(0)).alias("n_after"),
                      "consensus_species", "frac_votes_for_species",
                      F.coalesce(conflict, F.when(F.col("consensus_species").isNotNull(), F.lit(False)))
                       .alias("reason_conflict"))


def unretired_subject_backlog(subjects: DataFrame, rows: DataFrame, workflow_id: int = 4471) -> DataFrame:
    """Per upload batch: active photos, never-classified ones, and classification counts."""
    active = subjects.filter((F.col("workflow_id") == F.lit(workflow_id)) & F.col("retired_at").isNull()).select(
        "subject_id", "subject_set_id", "classifications_count")
    per_subject = (rows.groupBy(C.subject_id().alias("subject_id"))
                       .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last")))
    j = active.join(per_subject, "subject_id", "left")
    return j.groupBy("subject_set_id").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("n").isNull()).alias("n_never_classified"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("export_classifications"),
        F.coalesce(F.sum("classifications_count"), F.lit(0)).cast("bigint").alias("platform_classifications"),
        F.max("last").alias("last_classified_at"))


def _weighted_winners(marks: DataFrame, weights: DataFrame, blank: str) -> DataFrame:
    # Decimal sums don't depend on the order of the votes, so equal totals stay ties.
    w = (marks.join(weights, "user_name", "left")
              .withColumn("w", F.coalesce("w", F.lit(1.0)).cast("decimal(20,18)")))
    per_choice = w.groupBy("subject_id", "choice").agg(F.sum("w").alias("sw"))
    key = F.struct((-F.col("sw")).alias("v"), (F.col("choice") == F.lit(blank)).alias("b"),
                   F.col("choice").alias("c"))
    return per_choice.groupBy("subject_id").agg(
        F.min_by("choice", key).alias("species"), F.max("sw").alias("__top"), F.sum("sw").alias("__all"))


def reliability_weighted_consensus(spark: SparkSession, marks: DataFrame, max_rounds: int = 20,
                                   blank: str = X.BLANK_CHOICE) -> DataFrame:
    """Species per photo with votes weighted by each volunteer's agreement, iterated.

    Each round picks per-photo winners by summed weight, then sets every
    volunteer's weight to (agreements + 1) / (marks + 2). The loop stops when
    no winner changes or after ``max_rounds``. Each round's winners are
    written to the shared checkpoint folder so the lineage stays short and a
    lost executor re-reads a round instead of recomputing all of them. The
    driver only receives one number per round (how many winners changed).
    """
    m = materialize(marks.select("subject_id", "user_name", "choice"), "weighted_consensus/marks")
    n_marks = m.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_marks"))
    weights = m.select("user_name").distinct().withColumn("w", F.lit(1.0))
    previous, rounds = None, 0
    while True:
        rounds += 1
        winners = materialize(_weighted_winners(m, weights, blank), f"weighted_consensus/winners_{rounds}")
        if previous is not None:
            changed = (winners.join(previous.select("subject_id", F.col("species").alias("__prev")), "subject_id")
                              .filter(~F.col("species").eqNullSafe(F.col("__prev"))).count())
            if changed == 0:
                break
        if rounds >= max_rounds:
            break
        previous = winners
        weights = (m.join(winners.select("subject_id", F.col("species").alias("__win")), "subject_id")
                    .groupBy("user_name")
                    .agg(((F.count_if(F.col("choice") == F.col("__win")) + 1.0)
                          / (F.count(F.lit(1)) + 2.0)).alias("w")))
        weights = materialize(weights, f"weighted_consensus/weights_{rounds}")
    return (winners.join(n_marks, "subject_id")
                   .select("subject_id", "species", (F.col("__top").cast("double") / F.col("__all").cast("double")).alias("weighted_support"),
                           "n_marks", F.lit(rounds).cast("int").alias("rounds")))


def volunteer_skill(marks: DataFrame, truth: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per volunteer: what they marked against the species in the photo.

    ``truth`` has (subject_id, true_species). A mark is right if its species
    is in the photo's set. The other marks stand against the species left out,
    one each in name order; ``true_species`` is NULL where none is left, and
    ``choice`` is NULL where a species was left out without another mark.
    ``user_accuracy`` is the share of the volunteer's marks that are right.
    """
    present = truth.groupBy("subject_id").agg(F.array_sort(F.collect_set("true_species")).alias("__true"))
    said = (marks.groupBy("user_name", "subject_id", "classification_id")
                 .agg(F.array_sort(F.collect_set("choice")).alias("__said")))
    right = F.array_intersect("__said", "__true")
    pairs = (said.join(present, "subject_id")
                 .select("user_name", F.concat(right, F.array_except("__said", "__true")).alias("choice"),
                         F.concat(right, F.array_except("__true", "__said")).alias("true_species"))
                 .select("user_name", F.explode(F.arrays_zip("choice", "true_species")).alias("__p")))
    conf = pairs.groupBy("user_name", "__p.true_species", "__p.choice").agg(F.count(F.lit(1)).alias("n"))
    n_outcomes = marks.select("choice").distinct().count() + 1
    by_true = Window.partitionBy("user_name", "true_species")
    by_user = Window.partitionBy("user_name")
    return (conf.withColumn("n_true", F.sum("n").over(by_true))
                .withColumn("p_choice_given_true",
                            (F.col("n") + smoothing) / (F.col("n_true") + smoothing * n_outcomes))
                .withColumn("user_marks", F.sum(F.when(F.col("choice").isNotNull(), F.col("n"))).over(by_user))
                .withColumn("user_accuracy", F.sum(_right_marks()).over(by_user) / F.col("user_marks")))


def _right_marks() -> F.Column:
    return F.when(F.col("choice") == F.col("true_species"), F.col("n")).otherwise(0)


def score_marks(marks: DataFrame, skill: DataFrame, prior_marks: float = 2.0) -> DataFrame:
    """Marks with ``score``, the chance that the species marked is in the photo.

    It is the share of right marks among the volunteer's earlier marks of that
    species, joined by ``prior_marks`` marks as good as everyone's. Volunteers
    without a record get everyone's share, and species without one get 0.5.
    """
    own = (skill.filter(F.col("choice").isNotNull()).groupBy("user_name", "choice")
                .agg(F.sum("n").alias("__n"), F.sum(_right_marks()).alias("__right")))
    everyone = own.groupBy("choice").agg(((F.sum("__right") + 1) / (F.sum("__n") + 2)).alias("__all"))
    score = ((F.coalesce("__right", F.lit(0)) + prior_marks * F.coalesce("__all", F.lit(0.5)))
             / (F.coalesce("__n", F.lit(0)) + prior_marks))
    return (marks.join(own, ["user_name", "choice"], "left").join(F.broadcast(everyone), "choice", "left")
                 .select(*[marks[c] for c in marks.columns], score.alias("score")))


def species_records(skill: DataFrame) -> DataFrame:
    """Per volunteer and species they marked: how many marks and how many proved right."""
    return (skill.filter(F.col("choice").isNotNull()).groupBy("user_name", F.col("choice").alias("species"))
                 .agg(F.sum(_right_marks()).alias("n_found"), F.sum("n").alias("n_marked")))


def score_choices(marks: DataFrame, records: DataFrame) -> DataFrame:
    """Each classification's distinct choices, scored (n_found + 1) / (n_marked + 2) from ``species_records``."""
    choices = marks.select("classification_id", "subject_id", "user_name", "choice").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_found", "n_marked")]
    return (choices.join(records.withColumnRenamed("species", "choice"), ["user_name", "choice"], "left")
                   .select("classification_id", "subject_id", "user_name", "choice", *counts)
                   .withColumn("score", (F.col("n_found") + 1) / (F.col("n_marked") + 2)))


def consensus_validation(marks: DataFrame, winners: DataFrame, blank: str = X.BLANK_CHOICE) -> DataFrame:
    """Per species: how the volunteers' consensus compares with the experts' answers.

    ``marks`` carries ``gold_standard``; ``winners`` is the plurality consensus
    of the other rows. An expert answer is the earliest gold row of a subject.
    Only subjects that both experts and volunteers marked count.
    """
    is_gold = F.coalesce("gold_standard", F.lit(False))
    known = marks.filter(F.col("subject_id").isNotNull())
    answers = (known.filter(is_gold).groupBy("subject_id", "classification_id", "user_name")
                    .agg(F.collect_set(F.when(F.col("choice") != F.lit(blank), F.col("choice"))).alias("__said")))
    expert = (answers.groupBy("subject_id").agg(F.min_by("__said", F.struct("classification_id", "user_name")).alias("__said"))
                     .join(known.filter(~is_gold).select("subject_id").distinct(), "subject_id", "left_semi"))
    theirs = winners.join(expert.select("subject_id"), "subject_id", "left_semi").select(
        "subject_id", "species", F.col("species_fraction_support").alias("support"))
    named = expert.select("subject_id", F.explode("__said").alias("species"), F.lit(True).alias("__expert")).join(
        theirs, ["subject_id", "species"], "full")
    by_expert, by_volunteers = F.col("__expert").isNotNull(), F.col("support").isNotNull()
    return (named.groupBy("species").agg(
                F.count_if(by_expert).alias("n_expert"), F.count_if(by_volunteers).alias("n_volunteers"),
                F.count_if(by_expert & by_volunteers).alias("n_both"),
                F.avg(F.when(by_expert, F.col("support"))).alias("mean_support_right"),
                F.avg(F.when(~by_expert, F.col("support"))).alias("mean_support_wrong"))
            .select("species", "n_expert", "n_volunteers", "n_both", F.try_divide("n_both", "n_expert").alias("recall"),
                    F.try_divide("n_both", "n_volunteers").alias("precision"), "mean_support_right", "mean_support_wrong"))


def truth_labels(gold_sets: DataFrame, consensus: DataFrame) -> DataFrame:
    """Gold-standard species where experts labelled the photo, else the consensus."""
    gold = gold_sets.select("subject_id", F.explode("__gold").alias("true_species"), F.lit("gold").alias("source"))
    cons = (consensus.join(gold.select("subject_id").distinct(), "subject_id", "left_anti")
                     .select("subject_id", F.col("species").alias("true_species"), F.lit("consensus").alias("source")))
    return gold.unionByName(cons)

