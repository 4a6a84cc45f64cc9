"""Helpers to compare Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["classifications", "subjects", "workflows", "workflow_contents", "season_votes"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row):
    exact, approx = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<f>")
            approx.append(v)
        else:
            exact.append(v)
    return tuple(exact), approx


def same_rows(got: Counter, want: Counter, rel: float = 1e-9, abs_: float = 1e-6) -> tuple[bool, list, list]:
    """Multiset equality where floats match within a tolerance; returns unmatched rows of each side."""
    from collections import defaultdict
    left, right = defaultdict(list), defaultdict(list)
    for row, n in got.items():
        k, f = _split(row)
        left[k].extend([f] * n)
    for row, n in want.items():
        k, f = _split(row)
        right[k].extend([f] * n)
    missing, extra = [], []
    for k in set(left) | set(right):
        a = sorted(left.get(k, []))
        b = sorted(right.get(k, []))
        unmatched = list(b)
        for fa in a:
            hit = next((i for i, fb in enumerate(unmatched)
                        if all((x is None and y is None) or (x is not None and y is not None
                               and math.isclose(x, y, rel_tol=rel, abs_tol=abs_)) for x, y in zip(fa, fb))), None)
            if hit is None:
                extra.append((k, fa))
            else:
                unmatched.pop(hit)
        missing.extend((k, fb) for fb in unmatched)
    return not missing and not extra, missing[:3], extra[:3]
