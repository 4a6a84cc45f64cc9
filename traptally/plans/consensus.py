"""Consensus jobs: species per photo, modal counts and deer composition, the summary report.

Every job reads the raw tables under ``data_dir`` and returns a DataFrame;
``write_summary_report`` also materialises the intermediate stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.sources import tables

WORKFLOW_ID = 4471
VERSION = "52.10"


def _marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.consensus_marks(tables.classifications(spark, data_dir), WORKFLOW_ID, VERSION)


def species_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per photo and choice with share and rank."""
    return K.species_vote_shares(_marks(spark, data_dir))


def species_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus species per photo with support, evenness and ties."""
    return K.species_consensus(_marks(spark, data_dir))


def modal_animal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-voted animal count per photo and choice, ties kept."""
    return K.modal_animal_count(_marks(spark, data_dir))


def modal_deer_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-voted deer herd composition per photo, ties kept."""
    return K.modal_deer_composition(_marks(spark, data_dir))


def subject_image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image names, links and camera per survey subject."""
    return K.subject_image_catalog(tables.subjects(spark, data_dir), WORKFLOW_ID)


def consensus_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus species per photo with its images and camera."""
    return K.consensus_with_images(species_consensus(spark, data_dir),
                                   subject_image_catalog(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    cons, counts, deer = K.consensus_parts(_marks(spark, data_dir))
    return K.summary_report(cons, subject_image_catalog(spark, data_dir), counts, deer, how=how)


def consensus_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: consensus, images, modal counts and deer composition per photo."""
    return _summary(spark, data_dir, "left")


def consensus_summary_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report with one row per photo: counts matched to the winning species,
    smallest tied value of each part kept."""
    cons, counts, deer = K.consensus_parts(_marks(spark, data_dir))
    return K.summary_report(cons, subject_image_catalog(spark, data_dir), counts, deer, one_row=True)


def summary_matched_deer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary report for photos with images and a deer composition vote."""
    return _summary(spark, data_dir, "inner")


def write_summary_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the report chain as named stages and write every stage.

    The deduplicated, scoped classifications are written once and re-read, so
    the three consensus parts share one materialised input instead of
    re-running the dedup window three times. Each stage is registered as a
    temporary view of the same name for interactive inspection.
    """
    out = out_dir.rstrip("/")
    cls = tables.classifications(spark, data_dir)
    D.dedup_then_scope(cls, WORKFLOW_ID, VERSION).write.parquet(f"{out}/classifications_nodups")
    nodups = spark.read.parquet(f"{out}/classifications_nodups")
    nodups.createOrReplaceTempView("classifications_nodups")
    marks = X.survey_marks(nodups)
    stages = {
        "classification_choices": marks,
        "species_consensus": K.species_consensus(marks),
        "modal_animal_count": K.modal_animal_count(marks),
        "modal_deer_composition": K.modal_deer_composition(marks),
        "subject_images": subject_image_catalog(spark, data_dir),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    report = K.summary_report(stages["species_consensus"], stages["subject_images"],
                              stages["modal_animal_count"], stages["modal_deer_composition"])
    report.createOrReplaceTempView("summary_report")
    report.write.parquet(f"{out}/summary_report")
    return spark.read.parquet(f"{out}/summary_report")
