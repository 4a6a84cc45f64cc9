"""Consensus from rows stored by subject, and kept current delivery by delivery."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from tests.compare import normalised
from traptally.operators import consensus as K
from traptally.operators import dedup as D
from traptally.operators import flatten as X
from traptally.operators import subject_store as B
from traptally.sources import tables
from traptally.streaming import change_log as L


def rows(df):
    return normalised(map(tuple, df.collect()))


def test_consensus_on_a_table_by_subject_moves_no_rows(spark, data_root):
    cls = tables.classifications(spark, f"{data_root}/odd")
    table = f"by_subject_{uuid.uuid4().hex}"
    B.write_by_subject(cls, table, buckets=4)
    found = B.species_consensus(spark, table)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == rows(K.species_consensus(X.survey_marks(D.dedup_then_scope(cls))))
    surplus = B.count_duplicates(spark, table)
    assert "Exchange" not in surplus._jdf.queryExecution().executedPlan().toString()
    assert surplus.agg(F.sum("n_surplus")).first()[0] == cls.count() - D.keep_first(cls, D.PAIR_KEY).count()


def test_change_log_follows_the_consensus(spark, data_root):
    cls = tables.classifications(spark, f"{data_root}/sf0.001").filter(F.col("created_at") < dt.datetime(2025, 4, 14))
    # made-up late copies with smaller ids: they replace votes that were already counted
    late = cls.filter("subject_ids % 10 = 1").withColumns({
        "classification_id": F.col("classification_id") - 10**6, "created_at": F.lit(dt.datetime(2025, 4, 15)), "annotations": F.lit("[]")})
    cls = cls.unionByName(late).cache()
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    L.run_deliveries(cls.filter(F.col("created_at") < dt.datetime(2025, 3, 24)), out)
    L.run_deliveries(cls, out)  # a restart: goes on after the weeks that are done
    expected, before = set(), {}
    weeks = sorted(r[0] for r in cls.select(F.date_trunc("week", "created_at").cast("date")).distinct().collect())
    for week in weeks:
        so_far = cls.filter(F.col("created_at") < week + dt.timedelta(days=7))
        now = {r.subject_id: r for r in K.species_consensus(X.survey_marks(D.dedup_then_scope(so_far))).collect() if r.subject_id is not None}
        for s in now.keys() | before.keys():
            new, old = now.get(s), before.get(s)
            if (new and new.species) != (old and old.species):
                expected.add((week, s, old and old.species, *((new.species, new.num_classifications, new.frac_votes_for_species) if new else (None, 0, None))))
        before = now
    found = [tuple(r) for r in L.change_log(spark, out).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(r[3] is None for r in expected) and len(weeks) > 5
