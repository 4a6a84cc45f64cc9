"""Multi-species plurality consensus (Swanson et al. 2015) and season vote preparation.

A vote is one species line of one classification. Per subject the algorithm
takes k = the median number of species per non-blank classification, and
reports the k most-voted species with support, Pielou evenness, the range of
count bins and the share of votes with each behaviour flag.

Aggregations are keyed by (subject, ...) and use map-side partial
aggregation; no window ever runs over raw vote lines, so a subject that
everyone sees (a tutorial photo) does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators.consensus import tie_key

FLAGS = ["standing", "resting", "moving", "eating", "interacting", "babies"]
CARRIED = ["capture_event_id", "retire_reason", "season", "site", "roll", "filenames"]


def _lower_median(c: str) -> F.Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def merge_count_bins(bin_col: str) -> F.Column:
    """Aggregate bins of lines merged into one vote.

    Any ``11-50`` wins, else any ``51+``, else the summed numbers re-binned;
    NULL when no line has a valid bin. Order-free, so merges of any number of
    lines agree however they arrive.
    """
    b = F.col(bin_col)
    numeric = F.when(C.bin_rank(bin_col) <= 10, b.cast("int"))
    return (F.when(F.count_if(b == "11-50") > 0, F.lit("11-50"))
             .when(F.count_if(b == "51+") > 0, F.lit("51+"))
             .otherwise(C.bin_of_total(F.sum(numeric))))


def _flag_or(c: str) -> F.Column:
    """True if any line says true (trimmed, any case); NULL if every line is empty."""
    text = F.lower(F.trim(F.col(c)))
    return F.when(F.count_if(text != "") == 0, F.lit(None).cast("boolean")).otherwise(
        F.bool_or(text == "true"))


def condense_season_votes(votes: DataFrame, salt: str | None = None) -> DataFrame:
    """One line per (classification, species): merge split lines and pseudonymise.

    Count bins merge as in ``merge_count_bins`` (values are trimmed; non-bins
    are ignored), flags OR together, other columns take the smallest value of
    the group, and the volunteer name becomes its published hash.
    """
    v = votes.withColumn("__bin", F.when(C.bin_rank(F.trim("species_count")).isNotNull(),
                                         F.trim("species_count")))
    other = ["user_name", "subject_code", "capture_event_id", "created_at", "retire_reason",
             "season", "site", "roll", "filenames"]
    g = v.groupBy("classification_id", "species").agg(
        *[F.min(c).alias(c) for c in other], merge_count_bins("__bin").alias("species_count"),
        *[_flag_or(f).alias(f) for f in FLAGS])
    return g.select("classification_id", C.pseudonym("user_name", salt=salt).alias("user_hash"),
                    "subject_code", "capture_event_id", "created_at", "retire_reason", "season", "site",
                    "roll", "filenames", "species", "species_count", *FLAGS)


def user_hash_lookup(votes: DataFrame, salt: str | None = None) -> DataFrame:
    """Private map from each volunteer name to its pseudonym (keep it unpublished)."""
    return (votes.select("user_name").distinct()
                 .select("user_name", C.pseudonym("user_name", salt=salt).alias("user_hash")))


def plurality_consensus(votes: DataFrame, subject: str = "subject_code",
                        carry=(), median: str = "lower", tie_break: str = "name", seed: str = "0") -> DataFrame:
    """Plurality consensus over vote lines.

    ``votes`` has ``subject``, ``classification_id``, ``species`` (NULL or
    empty for a blank line), ``species_count`` (a bin label or NULL), the six
    flags as booleans, and any ``carry`` columns, which are taken from the
    subject's classification whose id sorts first as text. One output row per
    winning species; subjects without non-blank votes give none.
    """
    blank = F.col("species").isNull() | (F.col("species") == "")
    v = votes.withColumn("__blank", blank)
    per_class = v.groupBy(subject, "classification_id").agg(
        F.count_if(~F.col("__blank")).alias("__n_species"),
        *([F.min_by(F.struct(*carry), F.col("species")).alias("__carry")] if carry else []))
    k_expr = (_lower_median("__k_in") if median == "lower"
              else F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __k_in DESC)"))
    subj = (per_class.withColumn("__k_in", F.when(F.col("__n_species") > 0, F.col("__n_species")))
            .groupBy(subject).agg(
                F.count(F.lit(1)).alias("number_of_classifications"),
                F.count_if(F.col("__n_species") == 0).alias("number_of_blanks"),
                F.sum("__n_species").cast("bigint").alias("number_of_votes"),
                k_expr.cast("int").alias("__k"),
                *([F.min_by("__carry", F.col("classification_id").cast("string")).alias("__carry")]
                  if carry else [])))
    sv = v.filter(~F.col("__blank")).withColumn("__rank", C.bin_rank("species_count"))
    med = (_lower_median("__rank") if median == "lower"
           else F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __rank DESC)"))
    species = sv.groupBy(subject, "species").agg(
        F.count(F.lit(1)).alias("species_votes"),
        F.min("__rank").alias("__cmin"), med.cast("int").alias("__cmed"), F.max("__rank").alias("__cmax"),
        *[F.count_if(F.col(f)).alias(f"__{f}") for f in FLAGS])
    n = F.col("species_votes").cast("double")
    spread = species.groupBy(subject).agg(
        F.count(F.lit(1)).cast("int").alias("number_of_species"),
        F.sum(n * F.ln(n)).alias("__snln"), F.sum(n).alias("__sn"))
    evenness = (F.when(F.col("number_of_species") < 2, F.lit(0.0))
                 .otherwise((F.ln("__sn") - F.col("__snln") / F.col("__sn")) / F.ln(F.col("number_of_species"))))
    w = Window.partitionBy(subject).orderBy(F.col("species_votes").desc(),
                                            tie_key("species", tie_break, seed, subject).asc(), F.col("species").asc())
    ranked = (species.join(spread, subject).join(subj, subject)
              .withColumn("species_index", F.row_number().over(w).cast("int"))
              .filter(F.col("species_index") <= F.col("__k")))
    carried = [F.col("__carry").getField(c).alias(c) for c in carry]
    return ranked.select(
        subject, *carried, "number_of_classifications", "number_of_votes", "number_of_blanks",
        evenness.alias("pielou_evenness"), "number_of_species", "species_index", "species",
        "species_votes",
        (n / (F.col("number_of_classifications") - F.col("number_of_blanks"))).alias("species_fraction_support"),
        C.rank_bin("__cmin").alias("species_count_min"), C.rank_bin("__cmed").alias("species_count_median"),
        C.rank_bin("__cmax").alias("species_count_max"),
        *[(F.col(f"__{f}") / n).alias(f"species_fraction_{f}") for f in FLAGS])


def season_plurality(condensed: DataFrame, median: str = "lower") -> DataFrame:
    """Plurality consensus of a published season (condensed, pseudonymised lines)."""
    return plurality_consensus(condensed, "subject_code", CARRIED, median)


# Survey answers mapped to flat-vote fields: count answer keys to bins, and
# behaviour keys to the flag columns.
HOWMANY_TO_BIN = {"1150": "11-50", "51": "51+"}
BEHAVIOUR_FLAGS = {"standing": "STANDING", "resting": "RESTING", "moving": "MOVING",
                   "eating": "EATING", "interacting": "INTERACTING"}


def survey_marks_as_votes(marks: DataFrame, blank: str = "NOTHINGHERE") -> DataFrame:
    """Map survey marks to vote lines and merge same-choice marks of a classification."""
    how = F.try_element_at(F.col("answers"), F.lit("HOWMANY"))
    to_bin = F.create_map(*[F.lit(x) for kv in HOWMANY_TO_BIN.items() for x in kv])
    bin_ = F.when(how.isin(*HOWMANY_TO_BIN), F.try_element_at(to_bin, how)).when(C.bin_rank(how) <= 10, how)
    behaviour = F.from_json(F.try_element_at(F.col("answers"), F.lit("BEHAVIOR")), "array<string>")
    young = F.try_element_at(F.col("answers"), F.lit("YOUNGPRESENT")) == F.lit("YES")
    lines = marks.select(
        "subject_id", "classification_id",
        F.when(F.col("choice") != F.lit(blank), F.col("choice")).alias("species"),
        bin_.alias("__bin"),
        *[F.coalesce(F.array_contains(behaviour, key), F.lit(False)).alias(flag)
          for flag, key in BEHAVIOUR_FLAGS.items()],
        F.coalesce(young, F.lit(False)).alias("babies"))
    return (lines.groupBy("subject_id", "classification_id", "species")
                 .agg(merge_count_bins("__bin").alias("species_count"),
                      *[F.bool_or(f).alias(f) for f in FLAGS]))
