"""Stretches of a text that repeat the same words over and over, found in all periods at once.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends. Two suffixes of the text that share l words and
start q <= l words apart tell of a run of period q.

To find such pairs without comparing all, suffixes are united into classes by
decreasing length of their common prefix, as Kruskal's algorithm unites nodes by
decreasing weight. A class is kept as an ordered set of positions, the smaller one
is added to the larger, and only positions that become neighbours in a set are looked
at. The start of every run meets the position one period later in exactly that way.

Each document is worked on by itself, in one task, so the work grows with the text.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from traptally.llm.textblocks import in_small_batches

RUNS = "array<struct<start:long,length:long,period:long>>"


def word_codes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each word, equal for equal words of one text only, and the first word of each text."""
    numbers = count()
    codes: list[int] = []
    starts = [0]
    for words in texts:
        seen = defaultdict(numbers.__next__)
        codes += [seen[w] for w in words]
        starts.append(len(codes))
    return np.array(codes, np.int64), np.array(starts, np.int64)


def prefix_classes(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ..: the rank of each position by its first 2**k words, equal for equal words.

    The last entry ranks all suffixes. A rank is the number of suffixes that sort
    before the class, so a class keeps its rank while longer prefixes split it, and
    only positions in classes of several are sorted again.
    """
    sizes = np.bincount(codes)
    levels = [(np.cumsum(sizes) - sizes)[codes].astype(np.int32)]
    open_ = np.flatnonzero(sizes[codes] > 1)
    step = 1
    while len(open_):
        rank = levels[-1]
        after = np.full(len(open_), -1, np.int64)
        inside = open_ + step < len(codes)
        after[inside] = rank[open_[inside] + step]
        key = rank[open_].astype(np.int64) * (len(codes) + 1) + after + 1
        order = np.argsort(key, kind="stable")
        at, key = open_[order], key[order]
        old, place = rank[at], np.arange(len(at))
        fresh = np.r_[True, key[1:] != key[:-1]]
        first_of_old = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        first_of_new = np.maximum.accumulate(np.where(fresh, place, 0))
        refined = rank.copy()
        refined[at] = old + first_of_new - first_of_old
        levels.append(refined)
        open_ = at[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, pair by pair."""
    n = len(levels[0])
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < n
        same = inside & (levels[k][np.where(inside, x, 0)] == levels[k][np.where(inside, y, 0)])
        shared += same.astype(np.int64) << k
    return shared


def find_runs(codes: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_length`` words and ``min_exponent`` periods as (start, length, period), sorted."""
    if not len(codes):
        return []
    # a run's start and the position one period later share at least so many words
    least = min(max(min_length, min_exponent * q) - q for q in range(1, min_length + 1))
    levels = prefix_classes(codes)
    level = min(least.bit_length() - 1, len(levels) - 1)
    sizes = np.bincount(levels[level])
    members = np.flatnonzero(sizes[levels[level]] > 1)
    members = members[np.argsort(levels[-1][members])]
    left, right = members[:-1], members[1:]
    shared = common_prefixes(levels, left, right)
    near = np.flatnonzero(shared >= least)
    near = near[np.argsort(-shared[near], kind="stable")]

    before = np.r_[-1, codes].tolist()  # the word before each position
    runs = []
    classes: dict[int, list[int]] = {}
    for l, a, b in zip(shared[near].tolist(), left[near].tolist(), right[near].tolist()):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        last = -1
        for x, following in zip(small, [*small[1:], len(codes)]):
            at = bisect(large, x)
            # neighbours of x that come from the other class; those of its own class met it before
            pairs = [(large[at - 1], x)] if at and large[at - 1] != last else []
            if at < len(large) and large[at] < following:
                pairs.append((x, large[at]))
            for i, j in pairs:
                q = j - i
                if q <= l and q + l >= max(min_length, min_exponent * q) and before[i] != before[j]:
                    runs.append((i, q + l, q))
            large.insert(at, x)
            classes[x] = large
            last = x
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_words(runs: list[tuple[int, int, int]], n: int) -> np.ndarray:
    """True for each of ``n`` words that some run holds after its first period."""
    steps = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Replace ``text`` by ``runs``, its periodic runs, and ``collapsed``, the text with one period of each.

    Words are stretches without ASCII white space. Runs count if they have at least
    ``min_length`` words and ``min_exponent`` whole periods; they are ordered by start and
    period, with starts counted in words from 0. ``collapsed`` has its words joined by
    single spaces. A null text counts as empty: no runs and an empty text. Other
    columns pass through, but input columns with the added names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    carried = in_small_batches(docs).select(*kept, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    shape = StructType([*carried.schema.fields[:-1], StructField("runs", carried.select(F.lit(None).cast(RUNS)).schema[0].dataType), StructField("collapsed", StringType())])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py().split() for text in batch.columns[-1]]
            codes, starts = word_codes(texts)
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            runs = find_runs(codes, min_length, min_exponent)
            for (at, length, period), doc in zip(runs, np.searchsorted(starts, [r[0] for r in runs], "right") - 1):
                found[doc].append((int(at - starts[doc]), length, period))
            collapsed = []
            for words, own in zip(texts, found):
                if own:
                    words = [w for w, again in zip(words, repeated_words(own, len(words)).tolist()) if not again]
                collapsed.append(b" ".join(words).decode())
            listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(listed, run_type), pa.array(collapsed, pa.string())],
                                             names=[*kept, "runs", "collapsed"])

    return carried.mapInArrow(collapse, shape)
