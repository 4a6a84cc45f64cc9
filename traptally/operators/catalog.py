"""Workflow catalog: turn versioned questionnaire definitions into dimension tables.

The major version of a classification selects the task structure (the
``workflows`` row), the minor version selects the display texts (the
``workflow_contents`` rows, one per language). The catalog is built for every
version in use at once, so marks from many versions are labelled by one
equi-join. Workflow definitions do not grow with the classification volume,
so Spark broadcasts them where their size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C

CATALOG_COLUMNS = ["workflow_id", "version_major", "version_minor", "language", "task", "task_type",
                   "item_kind", "parent_key", "item_key", "position", "label"]


def versions_in_use(cls: DataFrame) -> DataFrame:
    """Distinct (workflow_id, major, minor) of the classifications.

    The list is resolved once and returned as a small local DataFrame: it is
    bounded by the number of questionnaire versions ever published, and every
    catalog branch reuses it instead of re-scanning the classifications.
    """
    found = (cls.select("workflow_id", "workflow_version").distinct()
                .select("workflow_id", C.version_major().alias("version_major"),
                        C.version_minor().alias("version_minor"))
                .filter(F.col("version_major").isNotNull() & F.col("version_minor").isNotNull())
                .distinct())
    return found.sparkSession.createDataFrame(found.collect(), found.schema)


def versioned_tasks(versions: DataFrame, workflows: DataFrame, contents: DataFrame,
                    language: str | None = None) -> DataFrame:
    """One row per (version in use, language, task) with the parsed task and strings."""
    wf = workflows.select("workflow_id", F.col("version").alias("version_major"), "first_task",
                          F.from_json("tasks", schemas.TASKS_JSON).alias("tasks"))
    wc = contents if language is None else contents.filter(F.col("language") == F.lit(language))
    wc = wc.select("workflow_id", F.col("version").alias("version_minor"), "language",
                   F.from_json("strings", schemas.STRINGS_JSON).alias("strings"))
    joined = versions.join(wf, ["workflow_id", "version_major"]).join(wc, ["workflow_id", "version_minor"])
    return joined.select("workflow_id", "version_major", "version_minor", "language", "first_task",
                         "strings", F.size("tasks").cast("int").alias("n_tasks"),
                         F.explode("tasks").alias("task", "spec"))


def _text(key) -> F.Column:
    return F.try_element_at(F.col("strings"), key)


def catalog_items(vt: DataFrame) -> DataFrame:
    """One labelled row per task item: questions, answers, instructions, tools,
    choices, survey questions and answers, shortcut boxes.

    Every item of a task is built in one projection with higher-order
    functions and unnested by a single explode, so the whole catalog is one
    narrow pass over the (small) versioned task table.
    """
    spec = F.col("spec")
    ttype = spec.getField("type")

    def item(kind, parent, key, position, label_key):
        return F.struct(F.lit(kind).alias("item_kind"), parent.cast("string").alias("parent_key"),
                        key.cast("string").alias("item_key"), position.cast("int").alias("position"),
                        label_key.cast("string").alias("label_key"))

    none = F.lit(None)
    empty = F.array().cast("array<struct<item_kind:string,parent_key:string,item_key:string,"
                           "position:int,label_key:string>>")

    def when_type(types, arr):
        return F.when(ttype.isin(*types), F.coalesce(arr, empty)).otherwise(empty)

    def positional(arr, kind):
        return F.transform(arr, lambda x, i: item(kind, none, i, i, x.getField("label")))

    choices = F.transform(spec.getField("choicesOrder"), lambda c, i: item(
        "choice", none, c, i, F.try_element_at(spec.getField("choices"), c).getField("label")))
    questions = F.transform(spec.getField("questionsOrder"), lambda q, i: item(
        "survey_question", none, q, i, F.try_element_at(spec.getField("questions"), q).getField("label")))
    answers = F.flatten(F.transform(spec.getField("questionsOrder"), lambda q, _: F.transform(
        F.try_element_at(spec.getField("questions"), q).getField("answersOrder"), lambda a, j: item(
            "survey_answer", q, a, j,
            F.try_element_at(F.try_element_at(spec.getField("questions"), q).getField("answers"), a)
             .getField("label")))))
    all_items = F.concat(
        when_type(["single", "multiple"], F.array(item("question", none, F.col("task"), none, spec.getField("question")))),
        when_type(["single", "multiple"], positional(spec.getField("answers"), "answer")),
        when_type(["drawing"], F.array(item("instruction", none, F.col("task"), none, spec.getField("instruction")))),
        when_type(["drawing"], positional(spec.getField("tools"), "tool")),
        when_type(["survey"], choices), when_type(["survey"], questions), when_type(["survey"], answers),
        when_type(["shortcut"], positional(spec.getField("answers"), "shortcut")))
    keys = ["workflow_id", "version_major", "version_minor", "language", "task"]
    return (vt.select(*keys, ttype.alias("task_type"), "strings", F.explode(all_items).alias("__i"))
              .select(*keys, "task_type", "__i.item_kind", "__i.parent_key", "__i.item_key", "__i.position",
                      _text(F.col("__i.label_key")).alias("label")))


def workflow_catalog(cls: DataFrame, workflows: DataFrame, contents: DataFrame,
                     language: str | None = None) -> DataFrame:
    """The labelled catalog of every workflow version in use."""
    return catalog_items(versioned_tasks(versions_in_use(cls), workflows, contents, language))


def workflow_tasks(cls: DataFrame, workflows: DataFrame, contents: DataFrame,
                   language: str = "en") -> DataFrame:
    """Tasks of each version in use with type, first-task flag and question text."""
    vt = versioned_tasks(versions_in_use(cls), workflows, contents, language)
    text = F.coalesce(F.when(F.col("spec.question").isNotNull(), _text(F.col("spec.question"))),
                      F.when(F.col("spec.question").isNull(), _text(F.col("spec.instruction"))))
    return vt.select("workflow_id", "version_major", "version_minor", "task",
                     F.col("spec.type").alias("task_type"), (F.col("task") == F.col("first_task")).alias("is_first"),
                     text.alias("text"), "n_tasks")


def workflow_structure(workflows: DataFrame) -> DataFrame:
    """Per workflow row and task: counts of answers, tools, details, questions, choices."""
    t = workflows.select("workflow_id", "version", F.from_json("tasks", schemas.TASKS_JSON).alias("tasks"))
    t = t.select("workflow_id", "version", F.size("tasks").cast("int").alias("n_tasks_in_workflow"),
                 F.explode("tasks").alias("task", "spec"))
    tools = F.coalesce(F.col("spec.tools"), F.array())
    details = F.flatten(F.transform(tools, lambda x: F.coalesce(x.getField("details"), F.array())))
    empty = F.expr("cast(array() as array<string>)")
    return t.select(
        "workflow_id", "version", "task", F.col("spec.type").alias("task_type"),
        F.coalesce(F.size("spec.answers"), F.lit(0)).cast("int").alias("n_answers"),
        F.coalesce(F.size("spec.tools"), F.lit(0)).cast("int").alias("n_tools"),
        F.coalesce(F.transform("spec.tools", lambda x: x.getField("type")), empty).alias("tool_types"),
        F.coalesce(F.size(details), F.lit(0)).cast("int").alias("n_details"),
        F.coalesce(F.transform(details, lambda x: x.getField("type")), empty).alias("detail_types"),
        F.coalesce(F.size("spec.questionsOrder"), F.lit(0)).cast("int").alias("n_questions"),
        F.coalesce(F.size("spec.choicesOrder"), F.lit(0)).cast("int").alias("n_choices"),
        F.col("spec.unlinkedTask").alias("unlinked_task"), "n_tasks_in_workflow")


def label_slugs(contents: DataFrame) -> DataFrame:
    """Every distinct label text of the workflow strings with its column-safe slug."""
    labels = (contents.select(F.explode(F.map_values(F.from_json("strings", schemas.STRINGS_JSON)))
                              .alias("label"))
                      .filter(F.col("label").isNotNull()).distinct())
    return labels.select("label", C.label_slug("label").alias("slug"))
