"""Near-duplicate, repeated-passage and packing operators against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from traptally.llm import embedding_neighbours, jaccard_join, packing, repeated_spans
from traptally.llm.graph import connected_components
from traptally.llm.near_pairs import bucket_links, exact_groups

DOCS = "doc_id long, text string, node string, document string, kept string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages and odd rows, made up for these tests."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    passage = " ".join(words(2, 60))
    return [" ".join(base), " ".join(base), " ".join(near), " ".join([*near, "more"]), None, "", "  \n ", "one", "one", "two words",
            "é" * 900, "ab " * 400, f"x{passage}y", f"{' '.join(words(3, 80))} {passage} {' '.join(words(4, 80))}", *(" ".join(words(s, 90)) for s in range(10, 20))]


def test_components_are_the_smallest_reachable_node(spark):
    edges = [(9, 8), (8, 7), (7, 1), (5, 4), (4, 5), (3, 3), (20, 9), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {9: 1, 8: 1, 7: 1, 1: 1, 20: 1, 5: 4, 4: 4}


def test_similar_documents_equal_brute_force(spark, texts):
    rows, links = jaccard_join.similar_documents(
        spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS))
    found = {r.doc_id: r for r in rows.select("doc_id", "node").join(links, "node").collect()}
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    for i, a in enumerate(sets):
        near = [j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)]
        assert found[i].n_links == len(near), i
        assert all(found[j].component == found[i].component for j in near)
    assert len({r.component for r in found.values()}) == len(texts) - 4


@pytest.mark.parametrize("block", [10_000, 30])
def test_all_rows_of_a_bucket_are_compared(spark, block):
    draw = np.random.default_rng(6)
    rows, expected = [], set()
    for bucket, size in enumerate([1, 2, 45, 50, 301]):
        bits = draw.integers(-2**63, 2**63, (size, 2))
        first = len(rows)
        for i in range(size // 2):  # the two rows of a pair lie half a bucket apart
            bits[size // 2 + i] = bits[i] ^ [1 << i % 60, 5]
            expected.add((first + i, first + size // 2 + i))
        rows += [(bucket, first + i, *map(int, b)) for i, b in enumerate(bits)]
    table = spark.createDataFrame(rows, "bucket long, node long, bits1 long, bits2 long").repartition(3)
    assert {tuple(sorted(r)) for r in bucket_links(table, 10, block=block).collect()} == expected


def test_large_groups_are_compared_in_blocks(spark):
    values = [i // 2 for i in range(60)]
    members = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)], "node long, copies long, value long")
    groups = spark.createDataFrame([(i, 0) for i in range(60)], "node long, component long")

    def close(a, b):
        return abs(a["value"].to_numpy()[:, None] - b["value"].to_numpy()) <= 1

    found = {r.node: r for r in exact_groups(members, groups, close, block=7).collect()}
    for i, v in enumerate(values):
        assert found[i].links == sum(abs(v - u) <= 1 for u in values) - 1
        assert found[i].component == 0


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, texts, hot):
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(docs, hot=hot).collect()}
    data = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if times[text[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        assert found[i].kept == bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert found[i].n_spans == sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))


def test_suffix_ranks_sort_strings():
    text = np.frombuffer(b"banana bandana banana", np.uint8)
    ranks = repeated_spans.suffix_ranks(text, 9)
    strings = [(text.tobytes() + bytes(9))[i:i + 9] for i in range(len(text))]
    order = sorted(set(strings))
    assert [order.index(s) for s in strings] == [sorted(set(ranks)).index(r) for r in ranks]


def test_vectors_link_by_cosine(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    vectors = [list(map(float, centres[i % 20] * (1 + i) + draw.normal(size=16) * 0.02)) for i in range(60)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3, vectors[0]]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: r for r in embedding_neighbours.near_duplicate_vectors(rows).collect()}
    x = np.array([*vectors, vectors[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    ids = [*range(60), 67]
    for i, row in zip(ids, near, strict=True):
        assert found[i].n_links == row.sum() - 1
        assert found[i].component_id == ids[int(np.argmax(row))]
    for i in range(60, 67):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


@pytest.mark.parametrize("capacities", [packing.Capacities(tokens=64), packing.Capacities(tokens=64, rule="dot"),
                                        packing.Capacities(tokens=64, documents=3, attention=2000, weights=(1, 1, 1))])
def test_packing_respects_every_capacity(spark, capacities):
    draw = random.Random(4)
    lengths = [draw.choice([1, 2, 3, 7, 30, 40, 44]) for _ in range(500)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length int").repartition(5), capacities).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    tokens, documents, attention = capacities.limits()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= tokens and len(places) <= documents and sum(n * n for _, n in places) <= attention
    if not capacities.documents:
        # No two of 40 and 44 fit together, nor does a 30 fit beside them; the short ones fill gaps.
        assert len(sequences) == sum(n > 32 for n in lengths) + -(-lengths.count(30) // 2)


def test_packing_does_not_shuffle_the_pieces(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for pieces from many tasks
    try:
        placed = packing.pack(spark.range(300).selectExpr("id AS doc_id", "int(1 + id % 9) AS length").repartition(7), packing.Capacities(tokens=16))
        plan = placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan and "Join" not in plan
    assert placed.count() == placed.select("sequence_id", "offset").distinct().count() == 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert jaccard_join.similar_documents(docs)[1].count() == 0
    assert repeated_spans.remove_repeats(docs).count() == 0
    assert embedding_neighbours.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert packing.pack(spark.createDataFrame([], "doc_id long, length int")).count() == 0
