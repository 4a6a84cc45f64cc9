"""Accounts that keep giving the same answers, found without comparing all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import flatten as X
from traptally.session import materialize


def answer_keys(rows: DataFrame, blank: str = X.BLANK_CHOICE) -> DataFrame:
    """Per row with a known subject and survey marks: its set of choices and all its details, as digests.

    The order of marks, questions and ticked items does not count, nor do repeated
    marks; missing answers equal empty ones.
    """
    tasks = F.filter(C.annotation_tasks(), lambda t: t["task"] == X.SURVEY_TASK)
    marks = F.flatten(F.transform(tasks, lambda t: F.filter(C.mark_list(t["value"]), lambda m: m["choice"].isNotNull())))

    def items(text: F.Column) -> F.Column:
        listed = F.array_sort(F.from_json(text, "array<string>"))
        return F.when(C.is_json_array(text), F.to_json(listed)).otherwise(F.concat(F.lit("="), text))

    def detail(m: F.Column) -> F.Column:
        answers = F.transform(F.map_entries(F.coalesce(m["answers"], C.empty_answers())), lambda a: F.struct(a["key"].alias("q"), items(a["value"]).alias("a")))
        return F.to_json(F.struct(m["choice"].alias("choice"), F.array_sort(answers).alias("answers")))

    choices = F.array_sort(F.array_distinct(F.transform("marks", lambda m: m["choice"])))
    details = F.array_sort(F.array_distinct(F.transform("marks", detail)))
    found = rows.select(C.subject_id().alias("subject_id"), "user_name", marks.alias("marks")).filter(F.col("subject_id").isNotNull() & (F.size("marks") > 0))
    return found.select("subject_id", "user_name", F.unhex(F.md5(F.to_json(choices))).alias("answer"), F.unhex(F.md5(F.to_json(details))).alias("details"),
                        (choices == F.array(F.lit(blank))).alias("is_blank"))


def _compared(pairs: DataFrame) -> DataFrame:
    """Per pair of accounts, how many subjects they share and answer alike; ``a`` and ``b`` are their answers to one."""
    return pairs.filter(~(F.col("a.is_blank") & F.col("b.is_blank"))).groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.count_if(F.col("a.answer") == F.col("b.answer")).alias("n_same"),
        F.count_if(F.col("a.details") == F.col("b.details")).alias("n_identical"),
        F.min(F.least("a.n_crowded", "b.n_crowded")).alias("n_crowded"))


def same_answer_accounts(answers: DataFrame, min_shared: int = 10, same_percent: int = 80, crowd: int = 100) -> DataFrame:
    """Pairs of accounts with at least ``min_shared`` shared subjects and equal answers on ``same_percent`` % of them.

    ``answers`` has one row per subject and account, as ``answer_keys`` gives them.
    Subjects that both call blank are not shared.

    Accounts are compared subject by subject, which is little work as a subject has few
    answers. Subjects with more than ``crowd`` accounts, such as a tutorial photo, come
    after: only for pairs that these can still bring over the limits, and for pairs with
    k equal answers there. If each account leaves out its k - 1 most common answers to such
    subjects, the latter still have one in common, so only accounts that meet in one of the
    others are compared.
    """
    least = -(-min_shared * same_percent // 100)
    answers = materialize(answers, "answers")
    sizes = answers.groupBy("subject_id").agg((F.count(F.lit(1)) > crowd).alias("crowded"))
    sized = answers.join(sizes, "subject_id")
    busy = sized.groupBy("user_name").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("crowded").alias("n_crowded")).filter(F.col("n_rows") >= min_shared)
    rows = materialize(sized.join(busy.drop("n_rows"), "user_name"), "busy_answers")

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select("subject_id", F.col("user_name").alias(f"user_{name}"), F.struct("answer", "details", "is_blank", "n_crowded").alias(name))

    few, many = rows.filter(~F.col("crowded")), rows.filter("crowded")
    usual = _compared(side(few, "a").join(side(few, "b"), "subject_id").filter(F.col("user_a") < F.col("user_b")))
    most = [F.col(c) + F.col("n_crowded") for c in ("n_shared", "n_same")]
    within_reach = (most[0] >= min_shared) & (100 * most[1] >= same_percent * most[0])
    usual = materialize(usual.filter(within_reach | (F.col("n_crowded") >= least)), "account_pairs")

    telling = many.filter(~F.col("is_blank") & (F.col("n_crowded") >= least))
    given = telling.groupBy("subject_id", "answer").agg(F.count(F.lit(1)).alias("given")).filter("given > 1")
    rank = F.row_number().over(Window.partitionBy("user_name").orderBy(F.col("given").desc(), "subject_id"))
    kept = telling.join(given, ["subject_id", "answer"]).withColumn("rank", rank).filter(F.col("rank") >= least)
    kept = materialize(kept.select("subject_id", "answer", "user_name"), "telling_answers")
    met = kept.withColumnRenamed("user_name", "user_a").join(kept.withColumnRenamed("user_name", "user_b"), ["subject_id", "answer"])
    pairs = usual.filter("n_crowded > 0").select("user_a", "user_b").union(met.filter("user_a < user_b").select("user_a", "user_b")).distinct()
    crowded = _compared(pairs.join(side(many, "a"), "user_a").join(side(many, "b"), ["user_b", "subject_id"]))

    numbers = ["n_shared", "n_same", "n_identical"]
    total = usual.unionByName(crowded).groupBy("user_a", "user_b").agg(*[F.sum(c).alias(c) for c in numbers])
    return total.filter((F.col("n_shared") >= min_shared) & (100 * F.col("n_same") >= same_percent * F.col("n_shared")))
