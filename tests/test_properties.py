"""Properties that must hold on any input: totals preserved, order and partitioning irrelevant."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C
from traptally.operators import activity as A
from traptally.operators import consensus as K
from traptally.operators import plurality as P
from traptally.operators import sessions as U
from traptally.plans import consensus, season
from traptally.sources import tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_session_and_hourly_totals_equal_row_count(spark, sf):
    cls = tables.classifications(spark, sf)
    n = cls.count()
    sessions = U.session_table(U.sessionize(U.with_duration_minutes(cls)))
    assert sessions.agg(F.sum("n_class")).first()[0] == n
    hourly = A.hourly_activity_report(cls.select("user_name", "created_at"))
    assert hourly.agg(F.sum("n_class_total")).first()[0] == n
    assert hourly.filter("n_class_registered + n_class_unregistered <> n_class_total").count() == 0


def test_consensus_does_not_depend_on_partitioning(spark, sf):
    cls = tables.classifications(spark, sf)
    base = K.species_consensus(K.consensus_marks(cls))
    shuffled = K.species_consensus(K.consensus_marks(cls.repartition(13, "user_ip")))
    assert rows_of(base) == rows_of(shuffled)
    from_cube = K.consensus_parts(K.consensus_marks(cls.repartition(5)))[0]
    assert rows_of(from_cube) == rows_of(base)


def test_evenness_and_support_bounds(spark, sf):
    out = season.season_plurality_consensus(spark, sf)
    assert out.filter("pielou_evenness < 0 OR pielou_evenness > 1.0000001").count() == 0
    assert out.filter("species_fraction_support <= 0 OR species_fraction_support > 1.0000001").count() == 0
    c = consensus.species_consensus(spark, sf)
    assert c.filter("top_choice_evenness < 0 OR top_choice_evenness > 1.0000001").count() == 0


def python_slug(label: str) -> str:
    """Independent statement of the slug rule, for comparison."""
    s = label.lower()
    s = "".join(ch for ch in s if ch not in C.SLUG_DELETED_CHARS)
    s = s.replace(" ", "_").replace("\n", "_")
    s = s.replace("__", "_").replace("__", "_")
    if len(s) > 35:
        s = s[:16] + "__" + s[-16:]
    if s.startswith("_"):
        s = s[1:]
    if s.endswith("_"):
        s = s[:-1]
    return s


def test_slug_matches_independent_rule_on_random_text(spark):
    rng = random.Random(11)
    alphabet = "abcXYZ _-?!&$.\n\t'\"()[]{}éß日本 0123"
    # Random label texts made up for the test, plus a few edge cases.
    labels = ["", "_", "__x__", " a ", "a" * 40, "How many? (count)"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r[0]: r[1] for r in df.select("label", C.label_slug("label")).collect()}
    assert all(got[x] == python_slug(x) for x in labels)


def test_bin_merge_is_order_free(spark):
    bins = ["3", "11-50", "51+", "7", ""]
    cols = schemas.SEASON_VOTE_COLUMNS
    rows = []
    for perm_id, perm in enumerate(itertools.permutations(bins, 3)):
        for line, b in enumerate(perm):
            r = {c: "" for c in cols}
            r.update(classification_id=f"c{perm_id}", user_name="u", subject_code="S", species="zebra",
                     species_count=b, created_at=str(line))
            rows.append(tuple(r[c] for c in cols))
    out = P.condense_season_votes(spark.createDataFrame(rows, schemas.SEASON_VOTES))
    expected = {}
    for perm_id, perm in enumerate(itertools.permutations(bins, 3)):
        valid = [b for b in perm if b]
        if "11-50" in valid:
            expected[f"c{perm_id}"] = "11-50"
        elif "51+" in valid:
            expected[f"c{perm_id}"] = "51+"
        else:
            total = sum(int(b) for b in valid)
            expected[f"c{perm_id}"] = None if not valid else (str(total) if total <= 10 else "11-50")
    assert {r[0]: r[1] for r in out.select("classification_id", "species_count").collect()} == expected


def test_gini_matches_brute_force_on_random_counts(spark):
    rng = random.Random(5)
    for trial in range(5):
        counts = [rng.choice([1, 1, 2, 3, 5, 8, 40, 200]) for _ in range(rng.randint(1, 60))]
        df = spark.createDataFrame([(f"u{i}", c) for i, c in enumerate(counts)], "user_name string, n_class bigint")
        from traptally.operators import stats as T
        n, mean = len(counts), sum(counts) / len(counts)
        brute = sum(abs(a - b) for a in counts for b in counts) / (2 * n * n * mean)
        assert T.gini(df).first()["gini"] == pytest.approx(brute)
