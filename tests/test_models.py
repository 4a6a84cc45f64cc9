"""Models learned from votes and detections, against small plain versions."""

from __future__ import annotations

import itertools
import json
import math
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest

from traptally import schemas
from traptally.operators import accounts as AC
from traptally.operators import error_rates as ER
from traptally.operators import occupancy as O
from traptally.plans import quality, season


def plain_error_rates(votes, rounds):
    """Probabilities per subject, by dictionaries and loops."""
    choices = sorted({v for _, _, v in votes})
    by_subject, by_user = defaultdict(list), defaultdict(list)
    for s, u, v in votes:
        by_subject[s].append((u, v))
        by_user[u].append((s, v))
    p = {s: {t: sum(v == t for _, v in own) / len(own) for t in choices} for s, own in by_subject.items()}
    for _ in range(rounds):
        prior = {t: sum(q[t] for q in p.values()) / len(p) for t in choices}
        rate = {}
        for u, own in by_user.items():
            for t, v in itertools.product(choices, choices):
                rate[u, t, v] = (0.1 + sum(p[s][t] for s, w in own if w == v)) / (0.1 * len(choices) + sum(p[s][t] for s, _ in own))
        for s, own in by_subject.items():
            w = {t: prior[t] * math.prod(rate[u, t, v] for u, v in own) for t in choices}
            p[s] = {t: x / sum(w.values()) for t, x in w.items()}
    return p


def test_error_rates_equal_a_plain_version(spark):
    draw = random.Random(8)
    truth = {s: draw.choice(["DEER", "ELK", "NOTHINGHERE"]) for s in range(25)}
    votes = [(s, f"u{u}", t if draw.random() < 0.5 + u / 20 else draw.choice(["DEER", "ELK", "NOTHINGHERE", "WOLF"]))
             for s, t in truth.items() for u in draw.sample(range(10), 4)]
    frame = spark.createDataFrame(votes, "subject_id long, user_name string, choice string")
    probable, rates, choices = ER.learn_error_rates(frame, 5)
    expected = plain_error_rates(votes, 5)
    found = {r.subject_id: dict(zip(choices, r.p)) for r in probable.collect()}
    assert found.keys() == expected.keys()
    assert all(found[s][t] == pytest.approx(x, abs=1e-9) for s, q in expected.items() for t, x in q.items())
    best = {r.subject_id: r for r in ER.most_probable(probable, frame, choices).collect()}
    assert all(best[s].probability == pytest.approx(max(q.values())) and best[s].n_votes == 4 for s, q in expected.items())
    assert all(0 < r.rate < 1 for r in ER.error_rate_table(rates, choices).collect())
    assert ER.most_probable(*[x if i != 1 else frame.limit(0) for i, x in enumerate(ER.learn_error_rates(frame.limit(0), 3))]).count() == 0


def test_error_rates_travel_by_volunteer_and_choice_not_by_vote(spark):
    votes = spark.range(4000).selectExpr("id % 2000 AS subject_id", "concat('u', id div 2000) AS user_name", "int(id % 3) AS given")
    placed = ER._in_blocks(votes, 3).toPandas()
    blocks = placed.block.nunique()
    assert blocks > 1 and (placed.groupby("subject_id").block.nunique() == 1).all()
    entries = placed[["block", "entry", "user_name", "given"]].drop_duplicates()
    assert len(entries) == len(entries[["block", "entry"]].drop_duplicates()) == blocks * 2 * 3
    own = spark.createDataFrame(placed[["block", "subject_id", "entry"]])
    messages = [(*map(int, r[:2]), r[2], int(r[3]), None) for r in entries.itertuples(index=False)]
    messages += [(b, -1, None, -1, None) for b in range(blocks)]
    seen = ER._seen(own, spark.createDataFrame(messages, ER.MESSAGE), 3, first=True).collect()
    assert len(seen) == len(messages)
    assert sum(sum(r.numbers) for r in seen if r.given >= 0) == pytest.approx(4000)


def test_ties_prefer_species_to_blank(spark):
    votes = spark.createDataFrame([(1, "a", "NOTHINGHERE"), (1, "b", "OWL"), (1, "c", "ELK")], "subject_id long, user_name string, choice string")
    truth, _, choices = ER.learn_error_rates(votes, 0)
    assert ER.most_probable(truth, votes, choices).first().species == "ELK"


def test_error_rates_are_written_and_compared_with_experts(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.consensus: r for r in quality.write_error_rates(spark, f"{data_root}/sf0.01", out, rounds=3).collect()}
    assert report.keys() == {"error rates", "majority"}
    assert all(0 < r.n_right <= r.n_photos for r in report.values())
    assert spark.read.parquet(f"{out}/error_rates").columns == ["user_name", "true_choice", "choice", "rate"]


def as_classification(i, user, subject, marks):
    row = dict.fromkeys(schemas.CLASSIFICATION_COLUMNS)
    return row | {"classification_id": i, "user_name": user, "subject_ids": subject, "annotations": json.dumps([{"task": "T0", "value": marks}])}


def test_accounts_with_equal_answers(spark):
    draw = random.Random(6)
    rows = []
    # made up: u1 repeats most answers of u0, in another order; everyone agrees on subjects 0 to 3
    for subject in range(40):
        first = [{"choice": draw.choice(["DEER", "ELK", "NOTHINGHERE"]), "answers": {"HOWMANY": "1", "BEHAVIOR": ["A", "B"]}}, {"choice": "OWL"}][:draw.randint(1, 2)]
        for u in range(8):
            if u > 1 and draw.random() < 0.3:
                continue
            marks = first if u < 2 and draw.random() < 0.93 or subject < 4 else [{"choice": draw.choice(["DEER", "ELK", "NOTHINGHERE", "OWL"])}]
            if u == 1:
                marks = [{"choice": m["choice"], "answers": {k: v[::-1] for k, v in reversed(m.get("answers", {}).items())}} for m in reversed(marks)] + marks[:1]
            rows.append(as_classification(len(rows), f"u{u}", subject, marks))
    answers = {}
    for r in rows:
        marks = json.loads(r["annotations"])[0]["value"]
        details = frozenset((m["choice"], frozenset((k, frozenset(v) if isinstance(v, list) else v) for k, v in m.get("answers", {}).items())) for m in marks)
        answers[r["user_name"], r["subject_ids"]] = frozenset(m["choice"] for m in marks), details
    expected = set()
    for a, b in itertools.combinations(sorted({u for u, _ in answers}), 2):
        both = [(answers[a, s], answers[b, s]) for s in range(40) if (a, s) in answers and (b, s) in answers]
        both = [(x, y) for x, y in both if not x[0] == y[0] == {"NOTHINGHERE"}]
        same = sum(x[0] == y[0] for x, y in both)
        for least, percent in ((10, 80), (5, 30)):
            if len(both) >= least and 100 * same >= percent * len(both):
                expected.add((least, a, b, len(both), same, sum(x[1] == y[1] for x, y in both)))
    keys = AC.answer_keys(spark.createDataFrame([tuple(r[c] for c in schemas.CLASSIFICATION_COLUMNS) for r in rows], schemas.CLASSIFICATIONS))
    found = {(least, *r) for least, percent in ((10, 80), (5, 30)) for r in AC.same_answer_accounts(keys, least, percent).collect()}
    assert found == expected and any(x[:3] == (10, "u0", "u1") for x in expected)
    for crowd in (0, 8):  # all or some subjects have more accounts
        assert {(5, *r) for r in AC.same_answer_accounts(keys, 5, 30, crowd).collect()} == {x for x in expected if x[0] == 5}


def test_occupancy_reaches_the_best_likelihood(spark):
    draw = random.Random(2)
    grid = np.linspace(0, 1, 501)
    psi, p = (x.ravel() for x in np.meshgrid(grid, grid))
    cases = [([1, 1], [1, 0]), ([3, 3], [3, 3]), ([5], [0]), ([1], [1]), ([9, 2, 30], [1, 0, 0])]
    for _ in range(25):
        days = [draw.randint(1, 40) for _ in range(draw.randint(1, 30))]
        chance = draw.random()
        cases.append((days, [sum(draw.random() < chance for _ in range(n)) if draw.random() < 0.6 else 0 for n in days]))
    for days, detected in cases:
        args = np.array(days, float), np.array(detected, float), np.ones(len(days))
        best = O.fit_occupancy(*args)
        assert best[2] >= O.log_likelihood(psi, p, *args).max() - 1e-6
        assert best[2] == pytest.approx(O.log_likelihood(np.array([best[0]]), np.array([best[1]]), *args)[0], abs=1e-9)
    assert O.fit_occupancy(np.array([1.0, 1.0]), np.array([1.0, 0.0]), np.ones(2))[2] == pytest.approx(-1.386, abs=1e-3)


def test_occupancy_of_a_season(spark, data_root):
    rows = season.site_occupancy_model(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(0 < r.n_sites_found <= r.n_sites and 0 <= r.occupancy <= 1 and 0 <= r.detection <= 1 for r in rows)
