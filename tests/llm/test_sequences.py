"""Periodic runs, fill-in-the-middle texts and web archives on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import random
import tempfile

import pytest
import regex
from pyspark.sql import functions as F

from traptally.llm import fill_in_middle, periodic_runs, warc

ODD_TEXTS = [None, "", "  ", "a", "\n\n x\ty", "日本語 🎉🎉", "word " * 5000, "a <P> b", "<M>", "x y " * 40 + "x"]
DOCS = "doc_id long, text string, form string, runs string, n string"


def brute_runs(words: list[bytes], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for q in range(1, n):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            smaller = (d for d in range(1, q) if q % d == 0 and words[at:at + length - d] == words[at + d:at + length])
            if length >= max(min_length, min_exponent * q) and end > at and next(smaller, None) is None:
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(draw.randint(0, 5)):
        words += [str(draw.randint(0, draw.choice([1, 2, 5]))).encode() for _ in range(draw.randint(1, 5))] * draw.randint(1, 7)
    return words


@pytest.mark.parametrize("least", [(6, 4), (4, 2), (2, 2), (9, 3)])
def test_runs_equal_brute_force(least):
    draw = random.Random(3)
    for _ in range(300):
        texts = [repetitive(draw) for _ in range(draw.randint(1, 4))]
        codes, starts = periodic_runs.word_codes(texts)
        expected = [(int(s) + at, length, q) for s, t in zip(starts, texts) for at, length, q in brute_runs(t, *least)]
        assert periodic_runs.find_runs(codes, *least) == expected


def test_collapsed_texts(spark):
    copies = ["one two " * 9 + "end"] * 3
    texts = [*ODD_TEXTS, *copies, "b a a a a a a c"]
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    assert [found[i].collapsed for i in range(6)] == ["", "", "", "a", "x y", "日本語 🎉🎉"]
    assert (found[6].collapsed, tuple(found[6].runs[0])) == ("word", (0, 5000, 1))
    assert all(found[i].collapsed == "one two end" for i in (10, 11, 12)) and found[13].collapsed == "b a c"
    assert found[0].form == "clash"
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def test_middles_can_be_put_back(spark):
    texts = ODD_TEXTS + [f"text {i} é🎉 <P" + "<" * (i % 3) for i in range(300)]
    rows = [(i, t, "clash", "kept", "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)] * 2
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, DOCS))
    found = made.withColumn("restored", fill_in_middle.restored()).collect()
    assert len(found) == len(rows)
    for r in found:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.restored == text and r.n == len(text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
        else:
            cut = r.prefix_chars + r.middle_chars
            assert r.output.endswith("<M>" + text[r.prefix_chars:cut]) and "<S>" + text[cut:] in r.output
    forms = [r.form for r in found if r.doc_id and r.doc_id >= len(ODD_TEXTS)]
    assert 0.8 < 1 - forms.count("plain") / 300 < 0.98 and 0.1 < forms.count("spm") / 300 < 0.3
    assert fill_in_middle.fill_in_middle(spark.createDataFrame(rows, DOCS).where("false")).count() == 0


@pytest.mark.parametrize("unit", ["(?s:.)", r"\X", r"\S+\s*|\s+", r"[^\n]*\n|[^\n]+"])
def test_long_texts_are_matched_in_stretches(unit):
    text = "éa 👩‍🚀 word\n\n" * 50
    units = regex.compile(f"({unit})*")
    assert fill_in_middle.unit_ends(units, text, stretch=37) == fill_in_middle.unit_ends(units, text)


RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
# Made-up pages from pieces of archives, which look like records or like their borders.
PIECES = ["\r\n\r\nWARC/1.", "\nWARC/1.", "\r\n\r\n", RECORD, RECORD * 3, "é🎉", "x" * 50, "\r", "\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\n"]


@pytest.mark.parametrize("split_bytes", [5000, 1 << 27])
def test_archives_give_back_every_page(spark, split_bytes):
    draw = random.Random(5)
    pages = [(i, draw.choice([None, "http://a/b c\r\nX: y", "http://é"]),
              "".join(draw.choices(PIECES, k=draw.randint(1, 6))) if i % 3 else draw.choice(["same", None, "", RECORD]), "kept") for i in range(90)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(2), f"{folder}/archives")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = warc.read_archives(spark, f"{folder}/archives").withColumn("key", warc.key_of(F.col("record_id")).cast("long")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = {html or "": i for i, _, html, _ in pages}
    assert sorted(r.key for r in found) == list(range(90))
    for r in found:
        html = pages[r.key][2] or ""
        assert r.http_length == len(html.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        if stored[html] == r.key:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, html.encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{stored[html]}>", None)


def test_archives_of_odd_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "page_id long, url string, html string"
    warc.write_archives(spark.createDataFrame([], schema), f"{folder}/none")
    assert warc.read_archives(spark, f"{folder}/none").count() == 0
    rows = [(1, "u", "same"), (1, "u", "same"), (None, "u", "same"), (0, "u", "same"), (2, "u", "a"), (3, "u", "a")]
    warc.write_archives(spark.createDataFrame(rows, schema), f"{folder}/some", least_revisit_bytes=2)
    found = warc.read_archives(spark, f"{folder}/some").select("record_id", "record_type").collect()
    assert sorted((r.record_id[10:-1], r.record_type) for r in found) == [
        ("", "response"), ("0", "revisit"), ("1", "response"), ("1", "response"), ("2", "response"), ("3", "response")]


def test_only_archives_are_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("not an archive\r\n\r\n" + RECORD,)], "value string").coalesce(1).write.text(f"{folder}/text")
    assert warc.read_archives(spark, f"{folder}/text").count() == 0
    cut_short = RECORD + "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nonly this"
    spark.createDataFrame([(cut_short,)], "value string").coalesce(1).write.text(f"{folder}/cut")
    assert [bytes(r.payload) for r in warc.read_archives(spark, f"{folder}/cut").collect()] == [b"hello"]
