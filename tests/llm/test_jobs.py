"""The jobs on whole tables and the stages of the pipeline, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import tempfile
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from traptally.llm import chat_format, queries
from traptally.session import checkpoint_root

KINDS = {"aa": "aeioulmn", "bb": "bcdfghrs"}
ODD_TEXTS = [None, "", "  ", "123 !!", "a", "\n\n x\ty", "日本語 �🎉", "x <|endoftext|> y", "word " * 30_000, "\\ é\x01"]
# names that the operators use themselves
CLASHING = ["node", "kept", "document", "score", "n_words", "component", "ids", "length"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def made_up(letters: str, n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def made_up_rows() -> list[tuple]:
    rows = [(i, made_up(KINDS[k], 60 + i % 40, i), k, "web") for i, k in enumerate(list(KINDS) * 60)]
    passage = made_up("日月火水木金土", 30, 1)
    rows += [(200 + i, f"{made_up('aeioulmn', 40, 900 + i)} {'丁七万'[i]}{passage}{'丈三上'[i]} {made_up('aeioulmn', 40, 950 + i)}", "aa", "web") for i in range(3)]
    rows += [(300, rows[0][1], "aa", None)] * 2 + [(None, rows[1][1] + " end", None, "web")]
    return rows + [(400 + i, t, None if i % 2 else "aa", None) for i, t in enumerate(ODD_TEXTS)]


@pytest.fixture(scope="module")
def data_dir(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(*r, len(r[1] or ""), *["clash"] * len(CLASHING)) for r in made_up_rows()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 3 > 0), 0) for r in rows if r[0] is not None] + [(None, 1, 0), (0, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def fold(doc_id: int | None, modulus: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % modulus


def test_languages_and_scores_of_all_documents(spark, data_dir):
    rows = made_up_rows()
    languages = queries.document_languages(spark, data_dir).collect()
    scores = queries.document_quality_scores(spark, data_dir).collect()
    for found, held in ((languages, (4, 2)), (scores, (5, 0))):
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
        assert all(r.held_out == (fold(r.doc_id, held[0]) == held[1]) and 0 <= r.score <= 1 for r in found)
    right = [r.lang_pred == rows[r.doc_id][2] for r in languages if r.held_out and r.doc_id < 120]
    assert sum(right) > 0.9 * len(right) > 0
    assert {r.lang_pred for r in languages if r.doc_id in (400, 401, 402, 403)} == {"und"}
    assert all(r.predicted == int(r.score >= 0.3) for r in scores)


def test_sequences_hold_the_ids_of_all_documents(spark, data_dir, tokenizer):
    texts = {r[0]: r[1] or "" for r in made_up_rows()}
    found, places = {}, {}
    for r in queries.packed_sequences(spark, data_dir).where("doc_id <> 300").collect():
        found.setdefault(r.doc_id, []).append(r)
    for r in queries.packed_sequences(spark, data_dir).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, pieces in found.items():
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            part = ids[at:at + r.length]
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            at += r.length
        assert at == len(ids)
    assert set(found) == {i for i in texts if i not in (None, 300)}
    for spans in places.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024


def test_digests_of_conversations(spark):
    # made-up turns that look like marks of the template
    turns = {1: [("user", "<|end|>\n"), ("assistant", "\\<|user|>"), ("assistant", "b")], 2: [("system", "")], 3: [("assistant", None)]}
    rows = [(c, i, role, text) for c, said in turns.items() for i, (role, text) in enumerate(said)]
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == set(turns)
    for c, said in turns.items():
        learned = "".join(text or "" for role, text in said if role == "assistant")
        listed = "".join(f"{role}\n{text or ''}\n" for role, text in said)
        assert found[c].n_turns == len(said)
        assert found[c].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_stages_keep_what_they_should(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    def kept(stage) -> list:
        out = stage(spark, docs, data_dir)
        assert out.dtypes == docs.dtypes
        assert {r.node for r in out.select("node").distinct().collect()} == {"clash"}
        return out.select("doc_id", "text", "n_chars").collect()

    known = {r.doc_id for r in kept(corpus_pipeline.known_language)}
    assert set(range(120)) <= known and not known & {400, 401, 402, 403}
    good = {r.doc_id for r in kept(corpus_pipeline.good_quality)}
    assert len(good & set(range(120))) > 110 and not good & {400, 401, 402, 403, 404, 408}
    single = [r.doc_id for r in kept(corpus_pipeline.one_of_each_group)]
    assert len(single) == docs.count() - 3 and single.count(300) + single.count(0) == 1 and (None in single) != (1 in single)
    assert {400, 401, 402, 403} <= set(single)


def test_cuts_leave_whole_characters(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = {r[0]: r[1] or "" for r in made_up_rows()}
    found = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, data_dir).collect()}
    assert set(found) == set(texts)
    for i, r in found.items():
        assert r.n_chars == len(r.text) and set(r.text) <= set(texts[i])
    assert found[406].text == ODD_TEXTS[6] and found[300].text == found[0].text == ""
    assert all(len(texts[200 + i]) > len(found[200 + i].text) > 200 and not set(found[200 + i].text) & set("日月火水木金土") for i in range(3))


def test_pipeline_leaves_only_its_result(spark, data_dir, tokenizer):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*/*"))
    packed = corpus_pipeline.run(spark, data_dir)
    assert len(set(root.glob("*/*")) - before) == 1
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert len(ids & set(range(120))) > 100 and not ids & {400, 401, 402, 403}


def test_stages_of_an_empty_table(spark, data_dir, tokenizer):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{data_dir}/documents.parquet").where(F.lit(False)).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
    spark.read.parquet(f"{data_dir}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    for job in (queries.document_languages, queries.document_quality_rules, queries.document_quality_scores, queries.packed_sequences,
                queries.document_pieces, queries.near_duplicate_documents, queries.repeated_passages, queries.documents_with_middle_last):
        assert job(spark, folder).count() == 0
