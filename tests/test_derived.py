"""Jobs without a SQL statement, checked against brute force, exact counterparts or round trips."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from traptally.operators import consensus as K
from traptally.operators import flatten as X
from traptally.operators import quality as Q
from traptally.plans import approx, consensus, engagement, flatten, quality, season
from traptally.sources import tables


def pseudonym(name: str) -> str:
    if name.startswith("not-logged-in"):
        return name
    return hashlib.sha224(name.encode("utf-8")[:39]).hexdigest()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_user_hash_lookup_matches_hashlib(spark, sf):
    rows = season.user_hash_lookup(spark, sf).collect()
    names = {r[0] for r in tables.season_votes(spark, sf).select("user_name").distinct().collect()}
    assert {r["user_name"] for r in rows} == names
    assert all(r["user_hash"] == pseudonym(r["user_name"]) for r in rows)


def test_published_season_votes_have_one_row_per_line_group(spark, sf):
    out = season.publish_season_votes(spark, sf)
    src = tables.season_votes(spark, sf)
    assert out.count() == src.select("classification_id", "species").distinct().count()
    users = {r[0]: r[1] for r in src.groupBy("classification_id", "species").agg(F.min("user_name")).select(
        F.concat_ws("|", "classification_id", "species"), "min(user_name)").collect()}
    for r in out.select("classification_id", "species", "user_hash").collect():
        assert r["user_hash"] == pseudonym(users[f"{r['classification_id']}|{r['species']}"])


def test_approx_distinct_totals_within_two_percent(spark, sf):
    got = approx.approx_project_distinct_totals(spark, sf).first()
    rows = engagement.clean_rows(spark, sf)
    from traptally.functions import columns as C
    exact = rows.agg(F.count_distinct(C.subject_id()), F.count_distinct("user_name"), F.count_distinct("user_ip")).first()
    for g, e in zip((got["approx_subjects"], got["approx_users"], got["approx_ips"]), exact):
        assert abs(g - e) <= 0.02 * e


def test_approx_hourly_users_within_five_percent(spark, sf):
    got = {r["time_start"]: r for r in approx_rows(engagement.approx_hourly_distinct_users(spark, sf))}
    exact = engagement.hourly_activity_report(spark, sf).filter("n_class_total > 0").collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["time_start"]]
        assert g["n_class"] == r["n_class_total"]
        assert abs(g["approx_users"] - r["n_users_total"]) <= 0.05 * r["n_users_total"]


def approx_rows(df):
    return df.collect()


def test_approx_user_count_quantiles_within_rank_error(spark, sf):
    counts = sorted(r[0] for r in engagement.user_class_counts(spark, sf).select("n_class").collect())
    n = len(counts)
    for r in approx.approx_user_count_quantiles(spark, sf).collect():
        share = sum(1 for c in counts if c <= r["value_p"]) / n
        lower = counts[max(0, -(-int(r["p"] * n * 1000) // 1000) - 1)]
        assert r["value_p"] in counts
        assert abs(share - r["p"]) <= 0.01 or r["value_p"] in (lower, counts[min(n - 1, int(r["p"] * n))])


def test_approx_duration_quantiles_within_rank_error(spark, sf):
    rows = engagement.clean_rows(spark, sf)
    from traptally.operators import scope as S
    vals = sorted(r[0] for r in S.valid_durations(rows).select("duration_seconds").collect())
    n = len(vals)
    for r in approx.approx_duration_median(spark, sf).collect():
        assert r["n_valid"] == n
        rank = vals.index(r["approx_seconds"])
        assert abs(rank - r["p"] * n) <= 0.01 * n + 1


def brute_reliability(marks, max_rounds=20, blank="NOTHINGHERE"):
    weights = defaultdict(lambda: 1.0)
    previous, rounds = None, 0
    while True:
        rounds += 1
        sums = defaultdict(lambda: defaultdict(float))
        for s, u, c in marks:
            sums[s][c] += weights[u]
        winners = {s: min(cs, key=lambda c: (-cs[c], c == blank, c)) for s, cs in sums.items()}
        if previous is not None and winners == previous:
            break
        if rounds >= max_rounds:
            break
        previous = winners
        agree, total = defaultdict(int), defaultdict(int)
        for s, u, c in marks:
            total[u] += 1
            agree[u] += c == winners[s]
        weights = defaultdict(lambda: 1.0, {u: (agree[u] + 1) / (total[u] + 2) for u in total})
    support = {s: sums[s][winners[s]] / sum(sums[s].values()) for s in sums}
    return winners, support, rounds


def test_reliability_weighted_consensus_matches_brute_force(spark, sf):
    marks = consensus._marks(spark, sf)
    local = [(r["subject_id"], r["user_name"], r["choice"]) for r in marks.collect()]
    winners, support, rounds = brute_reliability(local)
    got = Q.reliability_weighted_consensus(spark, marks).collect()
    assert len(got) == len(winners)
    for r in got:
        assert r["species"] == winners[r["subject_id"]]
        assert r["weighted_support"] == pytest.approx(support[r["subject_id"]])
        assert r["rounds"] == rounds


def test_subject_drilldown_covers_every_row_of_the_subject(spark, sf):
    out = flatten.subject_drilldown(spark, sf)
    subject = flatten.busiest_subject(tables.classifications(spark, sf)).first()["subject_id"]
    marks = X.mark_rows(tables.classifications(spark, sf).filter(
        F.coalesce("subject_ids", F.lit(-1)) == subject), task="T0")
    assert out.filter(F.col("choice").isNotNull()).count() == marks.count()
    names = [r["user_name"] for r in out.collect()]
    assert names == sorted(names)


def test_volunteer_skill_probabilities_sum_to_at_most_one(spark, sf):
    out = quality.volunteer_skill_model(spark, sf)
    sums = out.groupBy("user_name", "true_species").agg(F.sum("p_choice_given_true").alias("s")).collect()
    assert all(r["s"] <= 1.0 + 1e-9 for r in sums)
    acc = out.select("user_name", "user_accuracy").distinct().collect()
    assert all(0.0 <= r[1] <= 1.0 for r in acc)


def test_volunteer_skill_and_scores_on_a_worked_example(spark):
    from traptally.operators import quality as Q
    truth = spark.createDataFrame([(1, "DEER"), (1, "FOX"), (2, "DEER")], "subject_id long, true_species string")
    marks = spark.createDataFrame(
        [(1, 1, "ann", "DEER"), (1, 1, "ann", "FOX"), (2, 1, "bob", "DEER"), (2, 1, "bob", "WOLF"),
         (3, 2, "bob", "DEER"), (3, 2, "bob", "ELK"), (4, 1, "cat", "DEER")],
        "classification_id long, subject_id long, user_name string, choice string")
    skill = Q.volunteer_skill(marks, truth)
    assert {(r.user_name, r.true_species, r.choice, r.n) for r in skill.collect()} == {
        ("ann", "DEER", "DEER", 1), ("ann", "FOX", "FOX", 1), ("bob", "DEER", "DEER", 2), ("bob", "FOX", "WOLF", 1),
        ("bob", None, "ELK", 1), ("cat", "DEER", "DEER", 1), ("cat", "FOX", None, 1)}
    assert {(r.user_name, r.user_accuracy) for r in skill.collect()} == {("ann", 1.0), ("bob", 0.5), ("cat", 1.0)}
    new = spark.createDataFrame([("bob", "WOLF"), ("dan", "DEER"), ("dan", "BEAR")], "user_name string, choice string")
    scores = {(r.user_name, r.choice): r.score for r in Q.score_marks(new, skill).collect()}
    assert scores == pytest.approx({("bob", "WOLF"): 2 / 9, ("dan", "DEER"): 5 / 6, ("dan", "BEAR"): 0.5})


def test_summary_one_row_option_gives_one_row_per_subject(spark, sf):
    marks = consensus._marks(spark, sf)
    one = K.summary_report(K.species_consensus(marks), consensus.subject_image_catalog(spark, sf),
                           K.modal_animal_count(marks), K.modal_deer_composition(marks), one_row=True)
    assert one.count() == one.select("subject_id").distinct().count() == K.species_consensus(marks).count()


@pytest.mark.parametrize("bucket", ["day", "hour"])
def test_bucketed_sessions_equal_whole_history_window(spark, sf, bucket):
    from pyspark.sql import Window

    from traptally.operators import sessions as U
    rows = tables.classifications(spark, sf).select("classification_id", "user_name", "created_at")
    w = Window.partitionBy("user_name").orderBy("created_at", "classification_id")
    gap = F.unix_micros("created_at") - F.unix_micros(F.lag("created_at").over(w))
    start = F.when(gap.isNull() | (gap >= 3_600_000_000), 1).otherwise(0)
    naive = (rows.withColumn("s", start)
                 .withColumn("n", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
                 .select("classification_id", "user_name", "created_at", "n"))
    got = U.sessionize(rows, bucket=bucket, with_total=True).select(
        "classification_id", "user_name", "created_at", "session_number", "user_sessions")
    assert Counter(tuple(r)[:4] for r in got.collect()) == Counter(tuple(r) for r in naive.collect())
    totals = {r[0]: r[1] for r in naive.groupBy("user_name").agg(F.max("n")).collect()}
    assert all(r["user_sessions"] == totals[r["user_name"]] for r in got.collect())


def test_skew_safe_rank_equals_window_rank(spark, data_root):
    from pyspark.sql import Window

    from traptally.operators import dedup as D
    from traptally.functions import columns as C
    cls = tables.classifications(spark, f"{data_root}/odd").withColumn("__subject", C.subject_id())
    # A hot group: one volunteer-subject pair repeated many times (copies made up for the test).
    hot = (cls.limit(1).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(399))))
              .withColumn("classification_id", F.col("classification_id") + F.col("k") % 7).drop("k"))
    df = cls.unionByName(hot).unionByName(hot.withColumn("__subject", F.lit(None).cast("bigint")))
    order = ["classification_id", "created_at", "annotations", "metadata"]
    for setting in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.exchange.reuse"):
        spark.conf.set(setting, "false")
    got = D.rank_within(df, D.PAIR_KEY, order).select("__subject", "user_name", "classification_id", "__rank")
    w = Window.partitionBy(*D.PAIR_KEY).orderBy(*order)
    want = df.withColumn("__rank", F.row_number().over(w)).select("__subject", "user_name", "classification_id",
                                                                   "__rank")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    for setting in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.exchange.reuse"):
        spark.conf.unset(setting)
