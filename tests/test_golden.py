"""Worked examples with small hand-built inputs, including awkward rows.

All names, ids and answers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from traptally import schemas
from traptally.functions import columns as C
from traptally.operators import activity as A
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import plurality as P
from traptally.operators import scope as S
from traptally.operators import sessions as U
from traptally.operators import stats as T


def marks_df(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, user_name string, choice string, answers map<string,string>")


def classification(cid, user, subject, *, wf=4471, version="52.10", created="2025-03-05 10:00:00",
                   marks=(), live=True, started=None, finished=None, annotations=None):
    meta = {"live_project": live} if live is not None else {}
    if started:
        meta["started_at"] = started
    if finished:
        meta["finished_at"] = finished
    ann = annotations if annotations is not None else json.dumps(
        [{"task": "T0", "value": [{"choice": c, "answers": a, "filters": {}} for c, a in marks]}])
    return (cid, user, None, "ip", wf, "Camera survey", version, dt.datetime.fromisoformat(created), None, None,
            json.dumps(meta), ann, json.dumps({str(subject): {"retired": None}}), subject)


def cls_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CLASSIFICATIONS)


def votes(spark, counts):
    rows, u = [], 0
    for choice, n in counts.items():
        for _ in range(n):
            rows.append((1, f"u{u}", choice, {}))
            u += 1
    return marks_df(spark, rows)


@pytest.mark.parametrize("counts,evenness,tied", [
    ({"A": 6, "B": 3, "C": 1}, 0.133109, 1),
    ({"A": 4, "B": 4, "C": 2}, 0.318352, 2),
    ({"A": 5}, 0.0, 1),
    ({"A": 1}, 0.0, 1),
])
def test_top_choice_evenness(spark, counts, evenness, tied):
    row = K.species_consensus(votes(spark, counts)).first()
    assert round(row["top_choice_evenness"], 6) == evenness
    assert row["n_tied"] == tied


def test_blank_loses_ties(spark):
    row = K.species_consensus(votes(spark, {"NOTHINGHERE": 2, "RACCOON": 2})).first()
    assert row["species"] == "RACCOON"


def test_modal_count_keeps_ties_and_null_group(spark):
    rows = [(1, "a", "FOX", {"HOWMANY": "1"}), (1, "b", "FOX", {"HOWMANY": "1"}), (1, "c", "FOX", {"HOWMANY": "2"}),
            (1, "d", "COYOTE", {"HOWMANY": "1"}), (1, "e", "DEER", {})]
    got = {(r["choice"], r["number_of_animals"], r["number_of_votes_for_count"], r["frac_votes_for_count"])
           for r in K.modal_animal_count(marks_df(spark, rows)).collect()}
    assert got == {("FOX", "1", 2, 0.5), ("COYOTE", "1", 1, 0.25), ("DEER", None, 0, 0.0)}


def test_modal_deer_composition(spark):
    rows = [(1, "a", "DEER", {"ADULTANTLERLESS": "1"}), (1, "b", "DEER", {"ADULTANTLERLESS": "1", "YOUNG": "x"}),
            (1, "c", "DEER", {"ADULTANTLERED": "1", "YOUNG": "1"})]
    out = K.modal_deer_composition(marks_df(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["deer_counts"] == [1, 0, 0, 0] and out[0]["total_deer"] == 1
    assert (out[0]["number_votes_for_counts"], out[0]["num_answers"]) == (2, 3)


@pytest.mark.parametrize("counts,gini", [([1, 2, 3, 4], 0.25), ([1, 1, 1], 0.0), ([1, 1, 3], 0.266667), ([7], 0.0)])
def test_gini(spark, counts, gini):
    df = spark.createDataFrame([(f"u{i}", c) for i, c in enumerate(counts)], "user_name string, n_class bigint")
    assert round(T.gini(df).first()["gini"], 6) == gini


def test_gini_matches_brute_force(spark):
    counts = [1, 1, 2, 5, 5, 5, 9, 40, 3, 3]
    brute = sum(abs(a - b) for a in counts for b in counts) / (2 * len(counts) ** 2 * (sum(counts) / len(counts)))
    df = spark.createDataFrame([(f"u{i}", c) for i, c in enumerate(counts)], "user_name string, n_class bigint")
    assert T.gini(df).first()["gini"] == pytest.approx(brute)


@pytest.mark.parametrize("label,slug", [
    ("how many?", "how_many"), ("cats & dogs", "cats_&_dogs"), ("a_b c", "ab_c"),
    ("how many adult animals can you see in this picture", "how_many_adult_a___in_this_picture"),
])
def test_label_slug(spark, label, slug):
    assert spark.createDataFrame([(label,)], "l string").select(C.label_slug("l")).first()[0] == slug


def test_camera_id(spark):
    df = spark.createDataFrame([("May_2_AB0007x_1.jpg",), ("Apr_17_KN0031b_1.jpg",), ("short_name",), (None,)], "n string")
    assert [r[0] for r in df.select(C.camera_id("n")).collect()] == ["AB0007", "KN0031", None, None]


def test_pseudonym_matches_hashlib(spark):
    # Made-up names: a short one, an anonymous one, and one longer than 39 bytes with multibyte characters.
    names = ["alice", "not-logged-in-9f2c", "Ünïcode_Wanderer_with_a_very_long_name_éé"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "user_name string")
           .select(C.pseudonym()).collect()]
    assert got[0] == "38b7e5d5651aaf85694a7a7c6d5db1275af86a6df93a36b8a4a2e771"
    assert got[1] == names[1]
    assert got[2] == hashlib.sha224(names[2].encode("utf-8")[:39]).hexdigest()


def test_valid_durations_strict_bounds(spark):
    base = dt.datetime(2025, 3, 5, 10, 0, 0)
    rows = []
    for i, secs in enumerate([-1, 0, 1, 1799, 1800]):
        fin = base + dt.timedelta(seconds=secs)
        rows.append(classification(i, "u", 1, started=base.isoformat() + ".000Z", finished=fin.isoformat() + ".000Z"))
    kept = S.valid_durations(cls_df(spark, rows)).select("duration_seconds").collect()
    assert sorted(r[0] for r in kept) == [1.0, 1799.0]


def test_sessions_split_at_exact_gap(spark):
    times = ["2025-03-05 10:00:00", "2025-03-05 10:59:59", "2025-03-05 11:59:59", "2025-03-05 12:59:59",
             "2025-03-06 09:00:00"]
    df = spark.createDataFrame([(i, "u", dt.datetime.fromisoformat(t)) for i, t in enumerate(times)],
                               "classification_id bigint, user_name string, created_at timestamp")
    got = [r["session_number"] for r in U.sessionize(df).orderBy("classification_id").collect()]
    assert got == [1, 1, 2, 3, 4]


def test_sessions_across_day_buckets_match_single_window(spark):
    """A session crossing midnight is one session, whatever the bucketing."""
    times = ["2025-03-05 23:30:00", "2025-03-06 00:10:00", "2025-03-06 00:40:00", "2025-03-06 03:00:00"]
    df = spark.createDataFrame([(i, "u", dt.datetime.fromisoformat(t)) for i, t in enumerate(times)],
                               "classification_id bigint, user_name string, created_at timestamp")
    for bucket in ("day", "hour"):
        got = [r["session_number"] for r in U.sessionize(df, bucket=bucket).orderBy("classification_id").collect()]
        assert got == [1, 1, 1, 2]


def test_dense_hours_and_bands(spark):
    df = spark.createDataFrame([("a", dt.datetime(2025, 3, 5, 10, 15)), ("not-logged-in-x", dt.datetime(2025, 3, 5, 12, 0))],
                               "user_name string, created_at timestamp")
    rows = A.hourly_activity_report(df).orderBy("time_start").collect()
    assert len(rows) == 3
    assert rows[1]["n_class_total"] == 0 and rows[1]["frac_class_registered"] is None
    assert rows[0]["frac_class_registered"] == 1.0


def test_band_formula(spark):
    df = spark.createDataFrame([(100, 90, 10, 10, 9, 1)],
                               "n_class_total long, n_class_registered long, n_class_unregistered long, "
                               "n_users_total long, n_users_registered long, n_users_unregistered long")
    r = A.registered_share_bands(df).first()
    assert (r["frac_class_registered"], r["class_band_upper"], r["class_band_lower"]) == pytest.approx((0.9, 0.1, 0.25))


def test_dedup_orders_differ(spark):
    rows = [classification(1, "ada", 900, wf=99, version="1.1"), classification(2, "ada", 900)]
    df = cls_df(spark, rows)
    assert [r[0] for r in D.dedup_first_in_scope(df, 4471, 52).select("classification_id").collect()] == [2]
    assert D.dedup_then_scope(df, 4471, "52.10").count() == 0


def test_dedup_idempotent_and_complete(spark):
    rows = [classification(i, "ada" if i % 2 else "bob", 900 + i % 3, created=f"2025-03-05 10:0{i}:00")
            for i in range(8)] + [classification(3, "ada", 900, created="2025-03-05 10:03:00")]
    df = cls_df(spark, rows)
    once = D.keep_first(df)
    assert D.keep_first(once).count() == once.count()
    surplus = D.duplicate_stats(df).first()["n_surplus"]
    assert once.count() + surplus == df.count()


def test_scope_versions_compare_as_integers(spark):
    rows = [classification(1, "a", 1, version="52.10"), classification(2, "a", 1, version="52.1"),
            classification(3, "a", 1, version="52.9"), classification(4, "a", 1, version="bad")]
    df = cls_df(spark, rows)
    assert [r[0] for r in S.scope_exact(df, 4471, "52.10").select("classification_id").collect()] == [1]
    assert S.scope_major(df, 4471, 52).count() == 3
    assert S.scope_major(df, 4471, 99).count() == 0


@pytest.mark.parametrize("bins,expected", [
    (["2", "1"], "3"), (["6", "6"], "11-50"), (["51+", "3"], "51+"), (["11-50", "51+"], "11-50"),
    (["12", ""], None),
])
def test_merge_count_bins(spark, bins, expected):
    rows = [("c1", f"user{i}", "S1", "e", "t", "", "1", "", "", "", "", "zebra", b, "true", "", "", "", "", "FALSE")
            for i, b in enumerate(bins)]
    out = P.condense_season_votes(spark.createDataFrame(rows, schemas.SEASON_VOTES)).first()
    assert out["species_count"] == expected
    assert out["standing"] is True and out["resting"] is None and out["babies"] is False


def season_lines(spark, lines):
    cols = [c for c in schemas.SEASON_VOTE_COLUMNS]
    rows = []
    for cid, species in lines:
        r = {c: "" for c in cols}
        r.update(classification_id=cid, user_name=f"u{cid}", subject_code="S1", species=species, species_count="1",
                 standing="true", season="8")
        rows.append(tuple(r[c] for c in cols))
    return P.condense_season_votes(spark.createDataFrame(rows, schemas.SEASON_VOTES))


def test_plurality_worked_example(spark):
    """Nine volunteers mark species A and B, one marks A only: k = 2, support 1.0 and 0.9."""
    lines = [(f"c{i}", "A") for i in range(10)] + [(f"c{i}", "B") for i in range(9)]
    out = P.season_plurality(season_lines(spark, lines)).orderBy("species_index").collect()
    assert [r["species"] for r in out] == ["A", "B"]
    assert [r["species_fraction_support"] for r in out] == pytest.approx([1.0, 0.9])
    assert out[0]["pielou_evenness"] == pytest.approx(0.998001, abs=1e-6)


def test_plurality_all_blank_subject_has_no_winner(spark):
    assert P.season_plurality(season_lines(spark, [("c1", ""), ("c2", ""), ("c3", "")])).count() == 0


def test_lower_and_upper_median_k(spark):
    lines = [("c1", "A"), ("c2", "A"), ("c3", "A"), ("c3", "B"), ("c4", "A"), ("c4", "B")]
    lower = P.plurality_consensus(season_lines(spark, lines), "subject_code").count()
    upper = P.plurality_consensus(season_lines(spark, lines), "subject_code", median="upper").count()
    assert (lower, upper) == (1, 2)


def test_malformed_annotations_give_no_marks(spark):
    # Made-up broken JSON: truncated text, an object instead of a list, and an empty list.
    rows = [classification(1, "a", 1, annotations='[{"task": "T0", "value": [{"choice": "DE'),
            classification(2, "a", 2, annotations='{"task": "T0"}'),
            classification(3, "a", 3, annotations="[]"),
            classification(4, "a", 4, marks=[("FOX", {"HOWMANY": "2"})])]
    from traptally.operators import flatten as X
    got = X.explode_marks(cls_df(spark, rows)).select("classification_id", "choice", "number_of_animals").collect()
    assert [tuple(r) for r in got] == [(4, "FOX", "2")]


def test_shares_sum_to_one(spark):
    df = votes(spark, {"A": 3, "B": 2, "NOTHINGHERE": 1})
    total = K.species_vote_shares(df).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_hash_tie_break_is_stable_and_never_picks_blank_on_ties(spark):
    rows = votes(spark, {"FOX": 2, "COYOTE": 2, "NOTHINGHERE": 2})
    a = K.consensus_from_votes(K.choice_votes(rows), tie_break="hash", seed="7").first()["species"]
    b = K.consensus_from_votes(K.choice_votes(rows.repartition(3)), tie_break="hash", seed="7").first()["species"]
    assert a == b and a in ("FOX", "COYOTE")


def test_session_profile_first_and_last_two(spark):
    """Sessions of 1, 2, 3 and 4 rows lasting 2 minutes each row: lengths 2, 4, 6, 8."""
    rows, cid = [], 0
    for session, size in enumerate([1, 2, 3, 4]):
        for j in range(size):
            start = dt.datetime(2025, 3, 5 + session, 10, 5 * j)
            cid += 1
            rows.append(classification(cid, "volunteer_x", 100 + cid, created=start.isoformat(sep=" "),
                                       started=(start - dt.timedelta(minutes=2)).isoformat() + ".000Z",
                                       finished=start.isoformat() + ".000Z"))
    out = U.user_session_profile(cls_df(spark, rows)).first()
    assert out["n_sessions"] == 4 and out["class_count_session_list"] == "[1; 2; 3; 4]"
    assert (out["mean_session_length_first2"], out["mean_session_length_last2"]) == pytest.approx((3.0, 7.0))
    assert (out["mean_class_length_first2"], out["mean_class_length_last2"]) == pytest.approx((2.0, 2.0))
    assert out["which_session_longest"] == 4


def test_session_list_and_short_profiles(spark):
    times = ["2025-03-05 10:00:00", "2025-03-05 10:59:59", "2025-03-05 11:59:59"]
    rows = [classification(i, "solo", i, created=t) for i, t in enumerate(times)]
    out = U.user_session_profile(cls_df(spark, rows)).first()
    assert out["class_count_session_list"] == "[2; 1]"
    assert out["mean_session_length_first2"] == 0.0 and out["mean_class_length_last2"] == 0.0


def test_count_range_over_bins(spark):
    lines = [("c1", "A", "2"), ("c2", "A", "10"), ("c3", "A", "11-50"), ("c4", "A", "51+")]
    cols = schemas.SEASON_VOTE_COLUMNS
    rows = []
    for cid, species, count in lines:
        r = {c: "" for c in cols}
        r.update(classification_id=cid, user_name=cid, subject_code="S1", species=species, species_count=count)
        rows.append(tuple(r[c] for c in cols))
    out = P.season_plurality(P.condense_season_votes(spark.createDataFrame(rows, schemas.SEASON_VOTES))).first()
    assert (out["species_count_min"], out["species_count_median"], out["species_count_max"]) == ("2", "10", "51+")


def test_summary_fans_out_and_one_row_does_not(spark):
    rows = [(1, "a", "FOX", {"HOWMANY": "1"}), (1, "b", "FOX", {"HOWMANY": "1"}), (1, "c", "FOX", {"HOWMANY": "2"}),
            (1, "d", "COYOTE", {"HOWMANY": "1"}), (1, "e", "DEER", {})]
    m = marks_df(spark, rows)
    images = spark.createDataFrame([], "subject_id bigint, workflow_id int, camera_id string, imagename1 string, "
                                   "imagename2 string, imagename3 string, imagelink1 string, imagelink2 string, "
                                   "imagelink3 string")
    parts = (K.species_consensus(m), images, K.modal_animal_count(m), K.modal_deer_composition(m))
    fan = K.summary_report(*parts).collect()
    assert len(fan) == 3 and {r["species"] for r in fan} == {"FOX"}
    one = K.summary_report(*parts, one_row=True).collect()
    assert len(one) == 1 and one[0]["non_deer_choice"] == "FOX" and one[0]["non_deer_animal_count"] == "1"
