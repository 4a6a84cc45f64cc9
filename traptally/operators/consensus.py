"""Single-winner consensus per photo and the summary report built on it.

All work is keyed by subject. Subjects are small and evenly sized (a photo
retires after a bounded number of votes), so subject-keyed shuffles do not
skew. Votes are first reduced per (subject, choice) with map-side partial
aggregation; per-subject logic then runs on at most one entry per choice of
the workflow, a bounded list, using higher-order functions instead of
further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import dedup as D
from traptally.operators import flatten as X


def consensus_marks(cls: DataFrame, workflow_id: int = 4471, version: str = "52.10") -> DataFrame:
    """Survey marks for consensus: first row per (subject, volunteer) over all rows, then scope."""
    return X.survey_marks(D.dedup_then_scope(cls, workflow_id, version))


def choice_votes(marks: DataFrame) -> DataFrame:
    """Marks per (subject, choice); the blank choice counts as a choice."""
    return marks.groupBy("subject_id", "choice").agg(F.count(F.lit(1)).alias("votes"))


def species_vote_shares(marks: DataFrame) -> DataFrame:
    """Votes, the subject's total, each choice's share and its rank by votes."""
    w = Window.partitionBy("subject_id")
    return (choice_votes(marks)
            .withColumn("subject_total", F.sum("votes").over(w))
            .withColumn("share", F.col("votes") / F.col("subject_total"))
            .withColumn("vote_rank", F.rank().over(w.orderBy(F.col("votes").desc())).cast("int"))
            .select("subject_id", "choice", "votes", "subject_total", "share", "vote_rank"))


def tie_key(choice: str, tie_break: str = "name", seed: str = "0", subject: str = "subject_id") -> F.Column:
    """Order among equally voted choices: by name, or by a seeded hash.

    The hash order is pseudo-random but stable: the same seed, subject and
    choice always give the same position, so a retried task cannot change a
    winner.
    """
    if tie_break == "name":
        return F.col(choice)
    if tie_break == "hash":
        return F.md5(F.concat_ws(":", F.lit(seed), F.col(subject).cast("string"), F.col(choice)))
    raise ValueError(f"unknown tie_break {tie_break!r}")


def species_consensus(marks: DataFrame, blank: str = X.BLANK_CHOICE) -> DataFrame:
    """One row per subject: the most-voted choice, its support, ties and top-choice evenness.

    Ties go to a non-blank choice before the blank one, then to the smallest
    choice in binary order, so the result never depends on row order.
    ``top_choice_evenness`` is -sum(p ln p) over the tied top choices only,
    divided by ln(all marks); 0 when every mark agrees or there is one mark.
    """
    return consensus_from_votes(choice_votes(marks), blank)


def consensus_from_votes(counts: DataFrame, blank: str = X.BLANK_CHOICE, tie_break: str = "name",
                         seed: str = "0") -> DataFrame:
    """``species_consensus`` from (subject_id, choice, votes) rows.

    ``tie_break='hash'`` replaces the alphabetical order among tied non-blank
    choices with a seeded hash order (blank still loses ties).
    """
    rank_key = F.struct((-F.col("votes")).alias("v"), (F.col("choice") == F.lit(blank)).alias("b"),
                        tie_key("choice", tie_break, seed).alias("t"), F.col("choice").alias("c"))
    per = counts.groupBy("subject_id").agg(
        F.sum("votes").alias("num_classifications"),
        F.max("votes").alias("number_votes_for_species"),
        F.min_by("choice", rank_key).alias("species"),
        F.collect_list("votes").alias("__vs"))
    total = F.col("num_classifications").cast("double")
    tied = F.filter(F.col("__vs"), lambda v: v == F.col("number_votes_for_species"))
    plogp = F.aggregate(tied, F.lit(0.0), lambda acc, v: acc + (v / total) * F.ln(v / total))
    evenness = (F.when((F.size(F.col("__vs")) == 1) | (F.col("num_classifications") == 1), F.lit(0.0))
                 .otherwise(-plogp / F.ln(total)))
    return per.select(
        "subject_id", "species", "num_classifications", "number_votes_for_species",
        (F.col("number_votes_for_species") / total).alias("frac_votes_for_species"),
        evenness.alias("top_choice_evenness"),
        F.size(tied).cast("int").alias("n_tied"))


def retirement_limits(marks: DataFrame, blank: str = X.BLANK_CHOICE) -> DataFrame:
    """How often the first n classifications of a subject already give its final species, for every n.

    ``marks`` also carries ``created_at``, which orders a subject's
    classifications. A choice only gains votes, so the leader after n rows is
    the best (votes, choice) reached so far: running sums and a running
    minimum replace a consensus per subject and n.
    """
    order = ["created_at", "classification_id", "user_name"]
    rows = Window.partitionBy("subject_id").orderBy(*order)
    votes = (marks.filter(F.col("subject_id").isNotNull())
                  .withColumn("n", F.dense_rank().over(rows))
                  .groupBy("subject_id", "n", "choice").agg(F.count(F.lit(1)).alias("votes")))
    so_far = F.sum("votes").over(Window.partitionBy("subject_id", "choice").orderBy("n"))
    standing = votes.withColumn("standing", F.struct((-so_far).alias("v"), (F.col("choice") == F.lit(blank)).alias("b"),
                                                      F.col("choice").alias("c")))
    per_row = standing.groupBy("subject_id", "n").agg(F.min("standing").alias("best"))
    by_subject = Window.partitionBy("subject_id")
    leaders = per_row.select("subject_id", "n", F.min("best").over(by_subject.orderBy("n"))["c"].alias("leader"),
                             F.min("best").over(by_subject)["c"].alias("final"), F.max("n").over(by_subject).alias("total"))
    return (leaders.groupBy(F.col("n").alias("classification_limit"))
                   .agg(F.count(F.lit(1)).alias("n_subjects"), F.count_if(F.col("leader") == F.col("final")).alias("n_settled"),
                        F.sum(F.col("total") - F.col("n")).alias("n_saved"))
                   .select("classification_limit", "n_subjects", "n_settled",
                           (F.col("n_settled") / F.col("n_subjects")).alias("share_settled"), "n_saved"))


def modal_animal_count(marks: DataFrame) -> DataFrame:
    """Per (subject, choice), the most-voted HOWMANY answer, ties kept.

    Votes count marks with an answer, so a choice whose marks all lack one
    yields its NULL group with 0 votes. The share divides by the subject's
    answered marks over all choices (NULL when there are none).
    """
    counts = (marks.withColumn("number_of_animals", X.answer("HOWMANY"))
                   .groupBy("subject_id", "choice", "number_of_animals")
                   .agg(F.count("number_of_animals").alias("number_of_votes_for_count")))
    return modal_count_from_votes(counts)


def modal_count_from_votes(counts: DataFrame) -> DataFrame:
    """``modal_animal_count`` from (subject_id, choice, number_of_animals, number_of_votes_for_count)."""
    by_subject = Window.partitionBy("subject_id")
    by_choice = Window.partitionBy("subject_id", "choice")
    return (counts
            .withColumn("__answered", F.sum("number_of_votes_for_count").over(by_subject))
            .withColumn("__top", F.max("number_of_votes_for_count").over(by_choice))
            .filter(F.col("number_of_votes_for_count") == F.col("__top"))
            .select("subject_id", "choice", "number_of_animals", "number_of_votes_for_count",
                    F.try_divide(F.col("number_of_votes_for_count").cast("double"),
                                 F.col("__answered")).alias("frac_votes_for_count")))


def modal_deer_composition(marks: DataFrame) -> DataFrame:
    """Per subject, the most-voted whole deer composition vector, ties kept."""
    deer = marks.filter(F.col("choice") == F.lit(X.DEER_CHOICE)).withColumn("deer_counts", X.deer_vector())
    counts = deer.groupBy("subject_id", "deer_counts").agg(F.count(F.lit(1)).alias("number_votes_for_counts"))
    return modal_composition_from_votes(counts)


def modal_composition_from_votes(counts: DataFrame) -> DataFrame:
    """``modal_deer_composition`` from (subject_id, deer_counts, number_votes_for_counts)."""
    w = Window.partitionBy("subject_id")
    dc = F.col("deer_counts")
    return (counts
            .withColumn("num_answers", F.sum("number_votes_for_counts").over(w))
            .withColumn("__top", F.max("number_votes_for_counts").over(w))
            .filter(F.col("number_votes_for_counts") == F.col("__top"))
            .select("subject_id", "deer_counts",
                    F.get(dc, 0).alias("adult_antlerless"), F.get(dc, 1).alias("adult_antlered"),
                    F.get(dc, 2).alias("adult_head_not_visible"), F.get(dc, 3).alias("young"),
                    F.aggregate(dc, F.lit(0), lambda a, x: a + x).alias("total_deer"),
                    "number_votes_for_counts", F.col("num_answers").cast("bigint").alias("num_answers"),
                    (F.col("number_votes_for_counts") / F.col("num_answers")).alias("frac_votes_for_counts")))


def mark_cube(marks: DataFrame) -> DataFrame:
    """Marks reduced to (subject, choice, count answer, deer vector) -> n, partitioned by subject.

    Every consensus part is a re-aggregation of this cube, so the marks are
    parsed and shuffled once. Hash-partitioning the (much smaller) cube by
    subject lets every later per-subject aggregate, window and join run
    without another exchange.
    """
    return (marks.select("subject_id", "choice", X.answer("HOWMANY").alias("number_of_animals"),
                         F.when(F.col("choice") == F.lit(X.DEER_CHOICE), X.deer_vector()).alias("deer_counts"))
                 .groupBy("subject_id", "choice", "number_of_animals", "deer_counts")
                 .agg(F.count(F.lit(1)).alias("n"))
                 .repartition("subject_id"))


def consensus_parts(marks: DataFrame, blank: str = X.BLANK_CHOICE):
    """(species consensus, modal counts, modal deer compositions) from one mark cube."""
    cube = mark_cube(marks)
    votes = cube.groupBy("subject_id", "choice").agg(F.sum("n").alias("votes"))
    counts = cube.groupBy("subject_id", "choice", "number_of_animals").agg(
        F.sum(F.when(F.col("number_of_animals").isNotNull(), F.col("n")).otherwise(0))
         .alias("number_of_votes_for_count"))
    deer = (cube.filter(F.col("choice") == F.lit(X.DEER_CHOICE))
                .groupBy("subject_id", "deer_counts").agg(F.sum("n").alias("number_votes_for_counts")))
    return (consensus_from_votes(votes, blank), modal_count_from_votes(counts),
            modal_composition_from_votes(deer))


def subject_image_catalog(subjects: DataFrame, workflow_id: int = 4471) -> DataFrame:
    """Per subject row of a workflow: three image names, three links and the camera."""
    meta = F.from_json(F.col("metadata"), "map<string,string>")
    locs = F.from_json(F.col("locations"), "map<string,string>")
    s = (subjects.filter(F.col("workflow_id") == F.lit(workflow_id))
                 .select("subject_id", "workflow_id", meta.alias("__m"), locs.alias("__l")))
    names = [F.try_element_at(F.col("__m"), F.lit(f"#Image {i}")).alias(f"imagename{i}") for i in (1, 2, 3)]
    links = [F.try_element_at(F.col("__l"), F.lit(str(i - 1))).alias(f"imagelink{i}") for i in (1, 2, 3)]
    return (s.select("subject_id", "workflow_id", *names, *links)
             .select("subject_id", "workflow_id", C.camera_id("imagename1").alias("camera_id"),
                     *[f"imagename{i}" for i in (1, 2, 3)], *[f"imagelink{i}" for i in (1, 2, 3)]))


def consensus_with_images(consensus: DataFrame, images: DataFrame) -> DataFrame:
    """Consensus rows with their subject's images and camera (NULLs when unknown)."""
    return (consensus.join(images, "subject_id", "left")
            .select("subject_id", "species", "num_classifications", "number_votes_for_species",
                    "frac_votes_for_species", "top_choice_evenness", "workflow_id", "camera_id",
                    "imagename1", "imagename2", "imagename3", "imagelink1", "imagelink2", "imagelink3"))


SUMMARY_COLUMNS = [
    "subject_id", "num_classifications", "top_choice_evenness", "species", "frac_votes_for_species",
    "number_votes_for_species", "workflow_id", "camera_id", "imagename1", "imagename2", "imagename3",
    "imagelink1", "imagelink2", "imagelink3", "non_deer_choice", "non_deer_animal_count",
    "number_votes_for_non_deer_counts", "frac_votes_for_non_deer_counts", "deer_counts",
    "adult_antlerless", "adult_antlered", "adult_head_not_visible", "young", "total_deer",
    "number_votes_for_deer_counts", "number_answers_deer", "frac_votes_for_deer_counts",
]


def summary_report(consensus: DataFrame, images: DataFrame, counts: DataFrame, deer: DataFrame,
                   how: str = "left", one_row: bool = False) -> DataFrame:
    """Consensus per subject, with images, modal counts and modal deer composition.

    The count and deer parts join on subject alone, so rows multiply and a
    count may belong to a losing species. ``one_row=True`` instead matches
    counts on the winning species and keeps the smallest tied value of each
    part, giving one row per subject. ``how='inner'`` keeps only subjects
    with images and a deer vote.
    """
    c = counts.select("subject_id", F.col("choice").alias("non_deer_choice"),
                      F.col("number_of_animals").alias("non_deer_animal_count"),
                      F.col("number_of_votes_for_count").alias("number_votes_for_non_deer_counts"),
                      F.col("frac_votes_for_count").alias("frac_votes_for_non_deer_counts"))
    d = deer.select("subject_id", "deer_counts", "adult_antlerless", "adult_antlered",
                    "adult_head_not_visible", "young", "total_deer",
                    F.col("number_votes_for_counts").alias("number_votes_for_deer_counts"),
                    F.col("num_answers").alias("number_answers_deer"),
                    F.col("frac_votes_for_counts").alias("frac_votes_for_deer_counts"))
    base = consensus
    if one_row:
        c = (c.join(consensus.select("subject_id", F.col("species").alias("non_deer_choice")),
                    ["subject_id", "non_deer_choice"], "left_semi")
              .groupBy("subject_id").agg(F.min_by(F.struct(*[x for x in c.columns if x != "subject_id"]),
                                                  F.col("non_deer_animal_count")).alias("__c"))
              .select("subject_id", "__c.*"))
        d = (d.groupBy("subject_id").agg(F.min_by(F.struct(*[x for x in d.columns if x != "subject_id"]),
                                                  F.col("deer_counts")).alias("__d"))
              .select("subject_id", "__d.*"))
    joined = (base.join(images, "subject_id", how)
                  .join(c, "subject_id", "left")
                  .join(d, "subject_id", how))
    return joined.select(*SUMMARY_COLUMNS)
