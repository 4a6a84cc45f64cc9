"""Detection histories and events, retirement limits, validation and scores on small examples made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from traptally.operators import consensus as K
from traptally.operators import detections as W
from traptally.operators import quality as Q


@pytest.fixture(scope="module")
def captures(spark):
    votes = spark.createDataFrame([
        ("a", "1", "X", "2020-01-01 23:50:00;2020-01-01 23:49:00"), ("a", "1", "Y", "2020-01-01 23:50:00;2020-01-01 23:49:00"),
        ("b", "1", "X", "2020-01-02 00:18:59"), ("c", "1", "X", "2020-01-02 00:48:59"), ("d", "1", "Y", "oops;2020-01-04 10:00:00"),
        ("e", "1", "", "2020-01-09 10:00:00"), ("f", "1", "Y", "2020-02-31 10:00:00")],
        "subject_code string, season string, site string, capture_timestamps string")
    winners = spark.createDataFrame([("a", "fox", "2"), ("b", "fox", "11-50"), ("c", "fox", None), ("a", "owl", None), ("e", "elk", "1")],
                                    "subject_code string, species string, species_count_median string")
    return W.captured_subjects(votes), winners


def test_detection_history_tells_absent_from_unseen(captures):
    got = {(r.site, r.species): (r.n_days_active, r.n_days_detected, r.history) for r in W.detection_history(*captures).collect()}
    assert got == {("X", "fox"): (2, 2, [1, 1, None, None]), ("X", "owl"): (2, 1, [1, 0, None, None]),
                   ("Y", "fox"): (1, 0, [None, None, None, 0]), ("Y", "owl"): (1, 0, [None, None, None, 0])}


def test_detection_events_split_at_exactly_the_gap(captures):
    rows = W.detection_events(*captures).orderBy("species", "event_start").select(
        "species", F.unix_seconds("event_end") - F.unix_seconds("event_start"), "n_subjects", "max_count").collect()
    assert [tuple(r) for r in rows] == [("fox", 1799, 2, "11-50"), ("fox", 0, 1, None), ("owl", 0, 1, None)]


def test_retirement_limits_match_replayed_votes(spark):
    rng = random.Random(3)
    rows = [(s, n, f"u{n}", choice, n // 2) for s in range(40) for n in range(rng.randint(1, 9))
            for choice in {rng.choice(["DEER", "FOX", "NOTHINGHERE"]) for _ in range(rng.randint(1, 2))}]
    marks = spark.createDataFrame(rows, "subject_id long, classification_id long, user_name string, choice string, at int")
    got = K.retirement_limits(marks.withColumn("created_at", F.timestamp_seconds("at"))).collect()
    by_subject = defaultdict(lambda: defaultdict(list))
    for s, n, _, choice, _ in rows:
        by_subject[s][n].append(choice)

    def winner(classifications):
        votes = Counter(c for choices in classifications for c in choices)
        return min(votes, key=lambda c: (-votes[c], c == "NOTHINGHERE", c))

    photos = [[choices for _, choices in sorted(photo.items())] for photo in by_subject.values()]
    want = {n: (sum(len(p) >= n for p in photos), sum(len(p) >= n and winner(p[:n]) == winner(p) for p in photos),
                sum(max(len(p) - n, 0) for p in photos)) for n in range(1, max(map(len, photos)) + 1)}
    assert {r.classification_limit: (r.n_subjects, r.n_settled, r.n_saved) for r in got} == want


def test_consensus_validation_counts_agreeing_species(spark):
    marks = spark.createDataFrame(
        [(1, 1, "ann", "DEER", True), (1, 1, "ann", "FOX", True), (1, 2, "bob", "DEER", None), (1, 9, "eve", "ELK", True),
         (2, 3, "ann", "NOTHINGHERE", True), (2, 4, "bob", "DEER", False), (3, 5, "ann", "FOX", True), (None, 6, "bob", "FOX", True)],
        "subject_id long, classification_id long, user_name string, choice string, gold_standard boolean")
    winners = spark.createDataFrame([(1, "DEER", 1.0), (2, "DEER", 0.5)], "subject_id long, species string, species_fraction_support double")
    got = {r.species: tuple(r)[1:] for r in Q.consensus_validation(marks, winners).collect()}
    assert got == {"DEER": (1, 2, 1, 1.0, 0.5, 1.0, 0.5), "FOX": (1, 0, 0, 0.0, None, None, None)}


def test_choices_are_scored_by_the_record_of_their_species(spark):
    records = spark.createDataFrame([("ann", "DEER", 3, 4)], "user_name string, species string, n_found long, n_marked long")
    marks = spark.createDataFrame([(1, 1, "ann", "DEER"), (1, 1, "ann", "DEER"), (1, 1, "ann", "FOX"), (2, 1, "bob", "DEER")],
                                  "classification_id long, subject_id long, user_name string, choice string")
    got = sorted((r.user_name, r.choice, r.score) for r in Q.score_choices(marks, records).collect())
    assert got == [("ann", "DEER", 4 / 6), ("ann", "FOX", 0.5), ("bob", "DEER", 0.5)]
