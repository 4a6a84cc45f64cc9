"""Medians of very large groups, found over many tasks, equal the built-in ones."""

from __future__ import annotations

import random
import statistics

from tests.compare import normalised, same_rows
from traptally.operators import medians as M
from traptally.operators import sessions as U
from traptally.sources import tables


def test_selected_medians(spark):
    draw = random.Random(4)
    groups = {"hot": [draw.choice([-5, 0, 7, draw.randint(-2**62, 2**62)]) for _ in range(3000)], "one": [9], "two": [-3, 4],
              "same": [2**40] * 50, "ends": [-2**63, 2**63 - 1, 1], "none": [None]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    found = {r.key: r.median for r in M.selected_medians(spark.createDataFrame(rows, "key string, value long"), ["key"], "value").collect()}
    assert found == {key: float(statistics.median(values)) for key, values in groups.items() if key != "none"}
    assert M.selected_medians(spark.createDataFrame([], "key string, value long"), ["key"], "value").count() == 0


def test_sessions_of_very_active_volunteers(spark, data_root):
    cls = tables.classifications(spark, f"{data_root}/sf0.001")
    large = M.large_groups(cls, "user_name", 20)
    assert 0 < large.count() < cls.select("user_name").distinct().count()
    assert M.large_groups(cls, "user_name", 10**9) is None
    sessioned = U.sessionize(U.with_duration_minutes(cls))
    for make in (lambda large: U.session_table(sessioned, large=large), lambda large: U.user_session_profile(cls, large=large)):
        ok, missing, extra = same_rows(normalised(map(tuple, make(large).collect())), normalised(map(tuple, make(None).collect())))
        assert ok, (missing, extra)
