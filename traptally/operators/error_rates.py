"""Consensus from volunteers' error rates, learned together with the answers.

Expectation maximisation over one confusion table per volunteer: photos tell how
often a volunteer takes one species for another, and these rates tell how much each
vote says about a photo. No expert labels are needed.

A workflow has a fixed, small set of choices, so probabilities travel as arrays with a
place for each choice. Photos are dealt out in blocks of neighbouring ids, since photos
uploaded together are mostly seen by the same volunteers. Between a block and a volunteer
goes one array for each choice that they gave there, however many votes it stands for.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import flatten as X
from traptally.session import materialize

SMOOTHING = 0.1
# A block's votes times the number of choices: at most so many numbers are in a task's memory for each array.
BLOCK_NUMBERS = 20_000_000
LEAST_BLOCKS = 12
# After so many rounds the state is written, so that earlier rounds need not be kept or repeated.
ROUNDS_WRITTEN = 5
MESSAGE = "block int, entry int, user_name string, given int, numbers array<double>"


def distinct_votes(rows: DataFrame) -> DataFrame:
    """One vote for each distinct survey choice of a row with a known subject."""
    return (rows.select(C.subject_id().alias("subject_id"), "user_name", F.explode(F.array_distinct(X.survey_choices())).alias("choice"))
                .filter(F.col("subject_id").isNotNull()))


def _in_blocks(votes: DataFrame, n: int) -> DataFrame:
    """Votes with the ``block`` of their subject and, from 0, the ``entry`` of their volunteer and choice in it."""
    blocks = max(LEAST_BLOCKS, ceil(votes.count() * n / BLOCK_NUMBERS))
    entries = Window.partitionBy("block").orderBy("user_name", "given")
    return (votes.repartitionByRange(blocks, "subject_id").withColumn("block", F.spark_partition_id())
                 .withColumn("entry", F.dense_rank().over(entries) - 1))


def _sums(groups: np.ndarray, numbers: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """For each group the sum of its rows of ``numbers``."""
    return np.stack([np.bincount(groups, numbers[rows, t], n_groups) for t in range(numbers.shape[1])], axis=1)


def _numbers(messages: pa.Table, n: int) -> np.ndarray:
    return messages["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, n)


def _with_numbers(messages: pa.Table, numbers: np.ndarray) -> pa.Table:
    """The messages with other numbers, in pieces of a few megabytes."""
    starts = np.arange(0, numbers.size + 1, numbers.shape[1], dtype=np.int32)
    column = pa.ListArray.from_arrays(pa.array(starts), pa.array(numbers.ravel()))
    changed = messages.select(["block", "entry", "user_name", "given"]).append_column("numbers", column)
    return pa.Table.from_batches(changed.to_batches(max_chunksize=50_000), changed.schema)


def _probabilities(votes: pa.Table, messages: pa.Table, n: int, first: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The subjects of a block, the probability of every choice for each, and the subject's place for each vote.

    At ``first`` these are shares of votes. Logarithms keep products of many rates from vanishing.
    """
    subjects = votes["subject_id"].combine_chunks().dictionary_encode()
    at, entry, place = subjects.indices.to_numpy(), votes["entry"].to_numpy(), messages["entry"].to_numpy()
    # the mean over all subjects has entry -1, the last row
    known = np.empty((messages.num_rows, n))
    known[place] = np.eye(n)[messages["given"].to_numpy()] if first else _numbers(messages, n)
    p = _sums(at, known, entry, len(subjects.dictionary))
    if not first:
        p += known[-1]
        p = np.exp(p - p.max(axis=1, keepdims=True))
    return subjects.dictionary, p / p.sum(axis=1, keepdims=True), at


def _seen(votes: DataFrame, messages: DataFrame, n: int, first: bool) -> DataFrame:
    """Per block, volunteer and given choice: the sum of the subjects' probabilities of every choice."""

    def add(votes: pa.Table, messages: pa.Table) -> pa.Table:
        _, p, at = _probabilities(votes, messages, n, first)
        seen = np.vstack([_sums(votes["entry"].to_numpy(), p, at, messages.num_rows - 1), p.sum(axis=0)])
        return _with_numbers(messages, seen[messages["entry"].to_numpy()])

    return votes.groupBy("block").cogroup(messages.groupBy("block")).applyInArrow(add, MESSAGE)


def _log_rates(seen: DataFrame, n: int, parts: int) -> DataFrame:
    """The same rows with the logarithm of the volunteer's smoothed rate of that choice for every true choice."""

    def rate(messages: pa.Table) -> pa.Table:
        given = messages["given"].to_numpy()
        user = messages["user_name"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64) + 1
        pairs, at = np.unique(np.where(given < 0, 0, user * (n + 1) + given + 1), return_inverse=True)
        some = _sums(at, _numbers(messages, n), np.arange(len(at)), len(pairs))
        owner = pairs // (n + 1)
        every = _sums(owner, some, np.arange(len(pairs)), owner.max() + 1)[owner]
        rates = (some + SMOOTHING) / (every + SMOOTHING * n)
        mean = owner == 0
        rates[mean] = np.maximum(some[mean] / some[mean].sum(), 5e-324)
        return _with_numbers(messages, np.log(rates)[at])

    return seen.groupBy(F.pmod(F.xxhash64("user_name"), F.lit(parts))).applyInArrow(rate, MESSAGE)


def learn_error_rates(votes: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame, list[str]]:
    """Run ``rounds`` rounds on ``votes`` (``subject_id``, ``user_name``, ``choice``).

    Returns the probabilities of each subject (``subject_id``, ``p``), the error rates of
    each volunteer that led to them (``user_name``, ``given``, ``rate``), and the choices in the
    order of the arrays. ``given`` is a place in that order.
    """
    choices = sorted(r[0] for r in votes.select("choice").distinct().collect())
    n = len(choices)
    place = F.array_position(F.array(*map(F.lit, choices)) if n else F.array().cast("array<string>"), F.col("choice")) - 1
    placed = materialize(_in_blocks(votes.select("subject_id", "user_name", place.cast("int").alias("given")), n), "votes")
    entries = placed.select("block", "entry", "user_name", "given").distinct()
    # one more row for each block brings the mean probabilities of all subjects
    means = placed.select("block").distinct().selectExpr("block", "-1 AS entry", "string(null) AS user_name", "-1 AS given")
    messages = materialize(entries.unionByName(means).withColumn("numbers", F.lit(None).cast("array<double>")), "entries")
    own, parts = placed.select("block", "subject_id", "entry"), max(LEAST_BLOCKS, placed.select("block").distinct().count())
    for done in range(max(rounds, 1)):
        messages = _log_rates(_seen(own, messages, n, first=done == 0), n, parts)
        if (done + 1) % ROUNDS_WRITTEN == 0 or done + 1 >= rounds:
            messages = materialize(messages, "error_rates")

    def probabilities(votes: pa.Table, messages: pa.Table) -> pa.Table:
        subjects, p, _ = _probabilities(votes, messages, n, first=rounds == 0)
        return pa.table({"subject_id": subjects, "p": pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, n, dtype=np.int32)), pa.array(p.ravel()))})

    subject = placed.schema["subject_id"].dataType.simpleString()
    truth = materialize(own.groupBy("block").cogroup(messages.groupBy("block")).applyInArrow(probabilities, f"subject_id {subject}, p array<double>"), "truth")
    rates = messages.where("given >= 0").dropDuplicates(["user_name", "given"]).select("user_name", "given", F.transform("numbers", F.exp).alias("rate"))
    return truth, rates, choices


def most_probable(truth: DataFrame, votes: DataFrame, choices: list[str], blank: str = X.BLANK_CHOICE) -> DataFrame:
    """One row per subject: its most probable choice (ties: non-blank, then smallest text), that probability and its votes."""
    ranked = F.transform("p", lambda p, i: F.struct(
        (-p).alias("p"), (F.get(_texts(choices), i) == blank).alias("blank"), F.get(_texts(choices), i).alias("species")))
    counts = votes.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_votes"))
    return (truth.withColumn("best", F.array_min(ranked)).join(counts, "subject_id")
                 .select("subject_id", F.col("best.species").alias("species"), (-F.col("best.p")).alias("probability"), "n_votes"))


def _texts(choices: list[str]) -> Column:
    return F.array(*map(F.lit, choices)).cast("array<string>")


def error_rate_table(rates: DataFrame, choices: list[str]) -> DataFrame:
    """Each volunteer's error rates in long form: how often ``true_choice`` is given as ``choice``."""
    return rates.select("user_name", F.get(_texts(choices), F.col("given")).alias("choice"), F.posexplode("rate").alias("t", "rate")).select(
        "user_name", F.get(_texts(choices), F.col("t")).alias("true_choice"), "choice", "rate")


def expert_comparison(rows: DataFrame, consensus: dict[str, DataFrame]) -> DataFrame:
    """For each named consensus, on how many photos with an expert's answer its species is among the expert's.

    ``rows`` are classifications; the first expert row of a photo counts.
    """
    gold = (rows.filter("gold_standard").groupBy(C.subject_id().alias("subject_id"))
                .agg(F.min_by(X.survey_choices(), F.struct("classification_id", "created_at")).alias("answer")))
    found = None
    for name, table in consensus.items():
        one = gold.join(table.select("subject_id", "species"), "subject_id").agg(
            F.lit(name).alias("consensus"), F.count(F.lit(1)).alias("n_photos"), F.count_if(F.array_contains("answer", F.col("species"))).alias("n_right"))
        found = one if found is None else found.unionByName(one)
    return found
