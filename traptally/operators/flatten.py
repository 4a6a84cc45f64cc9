"""Flatten the nested JSON of a classification: tasks, marks, subject records, metadata.

Each function parses only the JSON it needs, once, with a narrow schema.
Marks keep their position in the raw list (numbered with ``transform`` before
elements without a choice are dropped) and are unnested with ``explode``;
carried columns that a caller does not select are pruned before the generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C

SURVEY_TASK = "T0"
SHORTCUT_TASK = "T1"
BLANK_CHOICE = "NOTHINGHERE"
DEER_CHOICE = "DEER"
# Deer herd composition questions, in vector order.
DEER_KEYS = ["ADULTANTLERLESS", "ADULTANTLERED", "ADULTHEADNOTVISIBLE", "YOUNG"]


def task_rows(cls: DataFrame, outer: bool = False) -> DataFrame:
    """One row per annotation element: adds ``task_index``, ``task`` and raw ``value``."""
    gen = F.posexplode_outer if outer else F.posexplode
    return (cls.select("*", gen(C.annotation_tasks()).alias("task_index", "__t"))
               .withColumn("task", F.col("__t").getField("task"))
               .withColumn("value", F.col("__t").getField("value"))
               .drop("__t"))


def mark_rows(cls: DataFrame, task: str | None = SURVEY_TASK, outer: bool = False) -> DataFrame:
    """One row per mark (an element with a ``choice``) in the list value of ``task``.

    ``task=None`` takes marks from every task. Adds ``task``, ``mark_index``,
    ``choice`` and ``answers`` (question key -> text; list answers as compact
    JSON; empty map when absent). With ``outer=True`` a classification without
    marks keeps one row with NULL mark fields.
    """
    if not outer:
        # Generators only: one row per task, then one per raw list element with
        # its position; elements without a choice are dropped afterwards, so
        # positions match the raw list.
        t = cls.select("*", F.explode(C.annotation_tasks()).alias("__t"))
        if task is not None:
            t = t.filter(F.col("__t.task") == F.lit(task))
        m = (t.select("*", F.posexplode(C.mark_list(F.col("__t.value"))).alias("mark_index", "__m"))
              .filter(F.col("__m.choice").isNotNull()))
        return (m.withColumn("task", F.col("__t.task"))
                 .withColumn("choice", F.col("__m.choice"))
                 .withColumn("answers", F.coalesce(F.col("__m.answers"), C.empty_answers()))
                 .drop("__t", "__m"))
    tasks = C.annotation_tasks()
    if task is not None:
        tasks = F.filter(tasks, lambda t: t.getField("task") == F.lit(task))
    # Outer form: keep one row for a classification without marks. A mark list
    # per task, tagged with its task key. Each element keeps its position in
    # the task's own list; elements without a choice are dropped after
    # numbering, so indexes match the raw list.
    per_task = F.transform(tasks, lambda t: F.struct(
        t.getField("task").alias("task"),
        F.filter(F.transform(C.mark_list(t.getField("value")),
                             lambda m, i: F.struct(i.alias("i"), m.alias("m"))),
                 lambda e: e.getField("m").getField("choice").isNotNull()).alias("marks")))
    out = (cls.select("*", F.explode_outer(per_task).alias("__tm"))
              .select("*", F.explode_outer(F.col("__tm").getField("marks")).alias("__im"))
              .withColumn("mark_index", F.col("__im").getField("i"))
              .withColumn("__m", F.col("__im").getField("m"))
              .drop("__im"))
    return (out.withColumn("task", F.col("__tm").getField("task"))
               .withColumn("choice", F.col("__m").getField("choice"))
               .withColumn("answers", F.when(F.col("__m").isNotNull(),
                                             F.coalesce(F.col("__m").getField("answers"),
                                                        C.empty_answers())))
               .drop("__tm", "__m"))


def answer(key: str) -> F.Column:
    """One answer of a mark as plain text; NULL when absent."""
    return F.try_element_at(F.col("answers"), F.lit(key))


def survey_choices(task: str = SURVEY_TASK) -> F.Column:
    """The choices of a row's marks in ``task``, in list order, as one array (empty when none).

    A projection with higher-order functions: no explode and no shuffle.
    """
    tasks = F.filter(C.annotation_tasks(), lambda t: t.getField("task") == F.lit(task))
    per_task = F.transform(tasks, lambda t: F.transform(
        F.filter(C.mark_list(t.getField("value")), lambda m: m.getField("choice").isNotNull()),
        lambda m: m.getField("choice")))
    return F.coalesce(F.flatten(per_task), F.array().cast("array<string>"))


def explode_marks(cls: DataFrame) -> DataFrame:
    """Species marks of every task, with the subject, blank-last choice and animal count."""
    m = mark_rows(cls, task=None)
    return m.select(
        "classification_id", C.subject_id().alias("subject_id"), "user_name", "workflow_id",
        "workflow_version", "created_at", "task", F.col("mark_index").cast("int").alias("mark_index"),
        "choice",
        F.when(F.col("choice") == F.lit(BLANK_CHOICE), F.lit("Z_" + BLANK_CHOICE))
         .otherwise(F.col("choice")).alias("choice_z"),
        "answers", answer("HOWMANY").alias("number_of_animals"))


def survey_marks(cls: DataFrame, extra=()) -> DataFrame:
    """Compact survey marks: classification id, subject, user, choice, answers."""
    m = mark_rows(cls, task=SURVEY_TASK)
    return m.select("classification_id", C.subject_id().alias("subject_id"), "user_name",
                    F.col("mark_index").cast("int").alias("mark_index"), "choice", "answers", *extra)


def _subject_records(cls: DataFrame) -> DataFrame:
    is_object = F.json_object_keys(F.col("subject_data")).isNotNull()
    return cls.withColumn("__sd", F.when(is_object, F.from_json(F.col("subject_data"),
                                                                schemas.SUBJECT_RECORD_JSON)))


def _record_fields(rec, with_all_retired: bool):
    r = rec.getField("retired")
    cols = [
        rec.getField("ID").alias("capture_id"),
        rec.getField("#Image 1").alias("imagename1"),
        rec.getField("#Image 2").alias("imagename2"),
        rec.getField("#Image 3").alias("imagename3"),
        r.getField("id").alias("retired_id"),
    ]
    if with_all_retired:
        cols += [r.getField("workflow_id").alias("retired_workflow_id"),
                 r.getField("subject_id").alias("retired_subject_id")]
    cols += [r.getField("classifications_count").alias("retired_classifications_count"),
             r.getField("retirement_reason").alias("retirement_reason")]
    if with_all_retired:
        cols += [C.iso_time(r.getField("created_at")).alias("retired_created_at"),
                 C.iso_time(r.getField("updated_at")).alias("retired_updated_at")]
    cols += [C.iso_time(r.getField("retired_at")).alias("retired_at")]
    return cols


def flatten_subject_data(cls: DataFrame) -> DataFrame:
    """One row per subject_data key: subject id, capture id, images, retirement record."""
    rec = F.col("__rec")
    return (_subject_records(cls)
            .select("classification_id", F.explode(F.col("__sd")).alias("__key", "__rec"))
            .select("classification_id", F.col("__key").try_cast("bigint").alias("subject_id"),
                    *_record_fields(rec, with_all_retired=True)))


def classification_flat_report(cls: DataFrame) -> DataFrame:
    """Every survey mark joined in-row with its classification, subject and retirement fields.

    No join is needed: the subject record travels inside the same row.
    """
    recs = _subject_records(cls)
    single = F.when(F.size(F.col("__sd")) == 1, F.col("__sd"))
    with_rec = (recs.withColumn("__key", F.get(F.map_keys(single), 0))
                    .withColumn("__rec", F.get(F.map_values(single), 0)))
    m = mark_rows(with_rec, task=SURVEY_TASK)
    return m.select("classification_id", "user_name", "workflow_id", "workflow_version", "created_at",
                    F.col("__key").try_cast("bigint").alias("subject_id"),
                    *_record_fields(F.col("__rec"), with_all_retired=False),
                    F.col("mark_index").cast("int").alias("mark_index"), "choice", "answers")


def parse_classification_metadata(cls: DataFrame) -> DataFrame:
    """Typed browser start/finish times, live flag, creation time and UTC day per row."""
    return (C.with_metadata_times(cls)
            .select("classification_id", "created_at", F.to_date("created_at").alias("created_day"),
                    "started_at", "finished_at", "live_project"))


def marks_per_classification(cls: DataFrame) -> DataFrame:
    """Survey marks plus shortcut entries, and the survey list length, per classification.

    Computed with higher-order functions over the parsed task array: no explode,
    no shuffle.
    """
    tasks = C.annotation_tasks()
    survey = F.filter(tasks, lambda t: t.getField("task") == F.lit(SURVEY_TASK))
    n_choices = F.aggregate(survey, F.lit(0),
                            lambda acc, t: acc + F.coalesce(F.json_array_length(t.getField("value")), F.lit(0)))
    n_marked = F.aggregate(survey, F.lit(0), lambda acc, t: acc + F.coalesce(F.size(
        F.filter(C.mark_list(t.getField("value")), lambda m: m.getField("choice").isNotNull())), F.lit(0)))
    n_shortcut = F.size(F.filter(tasks, lambda t: t.getField("task") == F.lit(SHORTCUT_TASK)))
    return (cls.filter(C.is_json_array("annotations"))
               .select("classification_id", (n_marked + n_shortcut).cast("int").alias("n_marks"),
                       n_choices.cast("int").alias("n_choices")))


def question_answers(cls: DataFrame) -> DataFrame:
    """One row per annotation element: task key and its raw answer text."""
    t = task_rows(cls.filter(C.is_json_array("annotations")))
    return t.select("classification_id", C.subject_id().alias("subject_id"), "task",
                    F.col("value").alias("value_text"))


def deer_vector(answers="answers") -> F.Column:
    """[antlerless, antlered, head not visible, young] as integers; others count 0."""
    return F.array(*[F.coalesce(F.try_element_at(F.col(answers), F.lit(k)).try_cast("int"), F.lit(0))
                     for k in DEER_KEYS])


def behaviours(answers="answers") -> F.Column:
    raw = F.try_element_at(F.col(answers), F.lit("BEHAVIOR"))
    return F.coalesce(F.from_json(raw, "array<string>"), F.expr("cast(array() as array<string>)"))


def deer_composition_vectors(cls: DataFrame) -> DataFrame:
    """Per deer mark: the herd composition vector and the ticked behaviours."""
    m = mark_rows(cls, task=SURVEY_TASK).filter(F.col("choice") == F.lit(DEER_CHOICE))
    return m.select("classification_id", C.subject_id().alias("subject_id"), "user_name",
                    F.col("mark_index").cast("int").alias("mark_index"),
                    deer_vector().alias("deer_counts"), behaviours().alias("behaviours"))


def subject_drilldown(cls: DataFrame, subject: int) -> DataFrame:
    """Every classification and mark of one subject, ordered by volunteer.

    The subject filter runs before any JSON is exploded.
    """
    rows = cls.filter(C.subject_id() == F.lit(subject))
    m = mark_rows(rows, task=SURVEY_TASK, outer=True)
    return (m.select("classification_id", "user_name", "created_at", "workflow_version",
                     F.col("mark_index").cast("int").alias("mark_index"), "choice", "answers")
             .orderBy("user_name", "created_at", "classification_id", "mark_index"))
