"""Text operators on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from traptally.llm import chat_format, html_text, language_id, packing, quality_classifier, quality_rules, sentencepiece_codec

ODD_TEXTS = [None, "", "  ", "123 !!", "a", "\n\n x\ty", "日本語 🎉🎉", "<s> <|endoftext|> ▁x", "word " * 3000, "\x00\x01 \\ é"]
DOCS = "doc_id long, text string, lang string, source string, score string, n_words string, statistics string"


def made_up(letters: str, n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 8))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "aeioulmn", "bb": "bcdfghrs", "cc": "äöüßklpt"}
    rows = [(i, made_up(kinds[k], 5 + i % 60, i), k) for i, k in enumerate(list(kinds) * 60)]
    odd = [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, k, "s", "clash", "clash", "clash") for i, t, k in rows + odd], DOCS)
    model = language_id.fit_language_model(docs.where("doc_id % 4 <> 1"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    held = [(i, k) for i, _, k in rows if i % 4 == 1]
    assert np.mean([found[i].lang_pred == k for i, k in held]) > 0.95
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(1000, 1004))
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language_id.fit_language_model(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_copies_are_drawn_one_by_one(spark, monkeypatch):
    drawn = []
    monkeypatch.setattr(language_id, "fit_language_model", lambda docs, order=F.col("text"): drawn.append(docs.select(order).distinct().count()))
    monkeypatch.setattr(language_id, "identify_languages", lambda docs, model: docs.withColumns({"lang_pred": F.lit("x"), "score": F.lit(1.0)}))
    docs = spark.createDataFrame([(i, "the same text", "x") for i in range(50)], "doc_id long, text string, lang string")
    corpus_pipeline.known_language(spark, docs, "")
    assert drawn == [50]


def brute_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_quality_rules(spark):
    clean = [made_up("abcdefgh", 60, i) for i in range(60)]
    noisy = [re.sub(" ", " $$ ", made_up("abcdefgh", 60, i)) for i in range(5)]
    twice = made_up("abc", 30, 1)
    texts = [*clean, *noisy, f"{twice}\n{twice}\n", "a b c d e a b c d e a b", *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else "x", None, "c", "clash", "c") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        counts = brute_counts(text)
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == counts, text
        assert found[i].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    assert all(found[i].kept for i in range(60))
    assert not any(found[i].kept for i in range(60, len(texts)))
    assert quality_rules.quality_verdicts(docs.where("false")).count() == 0


def test_small_sources_keep_their_clean_documents(spark):
    prose = [(i, made_up("abcdefgh", 60, i), "x", "prose") for i in range(400)]
    code = [(1000 + i, re.sub(" ", " $ ", made_up("abcdefgh", 60, i)), "x", "code") for i in range(30)]
    docs = spark.createDataFrame(prose + code, "doc_id long, text string, lang string, source string")
    assert all(r.kept for r in quality_rules.quality_verdicts(docs).collect())


def test_verdicts_do_not_change_with_the_size_of_a_source(spark):
    others = [(i, made_up("abcdefgh", 60, i), "x", "noisy" if i % 2 else "mixed") for i in range(400)]
    others = [(i, re.sub(" ", " $ ", t), s, o) if o == "noisy" else (i, t, s, o) for i, t, s, o in others]
    own = [(1000 + i, made_up("abcdefgh", 60, i), "x", "grows") for i in range(199)] + [(5000, re.sub(" ", " $ ", made_up("abcdefgh", 60, 1)), "x", "grows")]
    docs = spark.createDataFrame(others + own, "doc_id long, text string, lang string, source string")
    kept = [{r.doc_id for r in quality_rules.quality_verdicts(rows).where("kept").collect()} for rows in (docs.where("doc_id <> 1000"), docs)]
    assert kept[1] - kept[0] == {1000} and not kept[0] - kept[1]


def test_quality_scores(spark):
    texts = [made_up("abcdefgh", 30 + i % 50, i) for i in range(400)]
    texts = [t.upper() + "!!" if i % 5 == 0 else t for i, t in enumerate(texts)] + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, "x", "s", "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)
    measured = quality_classifier.with_statistics(docs, ["doc_id", "score"])
    labelled = measured.where("doc_id < 300").withColumn("label", F.when(F.col("doc_id") % 5 == 0, 0).otherwise(1))
    trees = quality_classifier.fit_from_table(labelled, F.col("doc_id"))
    found = {r.doc_id: r.score for r in quality_classifier.score_documents(measured, trees).collect()}
    assert len(found) == len(texts)
    assert all((found[i] > 0.5) == (i % 5 != 0) for i in range(300, 400))
    none = quality_classifier.fit_from_table(labelled.where("false"), F.col("doc_id"))
    assert {r.score for r in quality_classifier.score_documents(measured, none).collect()} == {0.5}


def test_fields_drawings_and_details_show_what_a_reader_sees():
    def see(html: str) -> str:
        return html_text.visible_text(html)

    assert see("a<textarea rows=2>b &lt;i> c</textarea>d") == "a b <i> c d"
    assert see("in <select><option>x<option selected>y</select> now") == "in y now"
    assert see("<select><optgroup label=g><option>x<option>y</select><select multiple><option>p<option>q</select>") == "x p q"
    assert see("<svg><title>t</title><defs><text>no</text></defs><text>one</text><g><text>two</text></g></svg>") == "one two"
    assert see("<details><summary>more</summary>hidden <p>text</details>") == "more"
    assert see("<details open><summary>more</summary>shown</details>") == "more\nshown"
    assert see("<select></select><details>x</details>") == ""


def test_visible_text(spark):
    page = ("<title>no</title><h1>A &amp; B</h1><p>one<p>two<ul><li>a<li>b<ol start=3><li>c</ol></ul><div hidden>no</div>"
            "<table><tr><th>k<th>value<tr><td>long<td>1</table><pre> x\n  y</pre><span style='display:none'>no</span><script>'</p>'</script>end")
    expected = "A & B\n\none\n\ntwo\n\n- a\n- b\n\n  3. c\n\nk     value\nlong  1\n\n x\n  y\n\nend"
    rows = spark.createDataFrame([(0, page, "clash"), (1, None, "clash"), (2, "", None), (3, "a < b <x", None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in html_text.extract_text(rows).collect()} == {0: expected, 1: "", 2: "", 3: "a < b <x"}
    assert html_text.visible_text("<div>" * 3000 + "deep" + "<a " * 3000).startswith("deep")


def test_attribute_values_of_any_length():
    long = "<b>no</b> " * 2000
    assert html_text.visible_text(f"a<div data-props='{long}' hidden>no</div><p title=\"{long}\">b</p>") == "a\n\nb"
    assert html_text.visible_text("<p title=\"x>a</p><p class=y'z>b</p>") == "a\n\nb"
    # made-up broken markup: no tag ends, as the only > lies inside a value
    for part in ("<a x=' ", "<a x=\" y=' ", "<a", "<a b "):
        assert html_text.visible_text(part * 50_000 + "<i z=\">\"") is not None


@pytest.mark.parametrize("tag", ["font", "div", "span", "b><i"])
def test_elements_stay_open_at_any_depth(tag):
    page = f"<{tag}>" * 30_000 + "a<script>no</script><div hidden>no<p>no</div><table><tr><td>k<td>v<tr><td>long<td>1</table><pre>x<b>y</b></pre>"
    assert html_text.visible_text(page) == "a\n\nk     v\nlong  1\n\nxy"


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_pieces_hold_the_ids_of_the_tokenizer(spark, tokenizer_dir):
    definition = packing.read_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer = Tokenizer.from_str(definition)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {}
    for r in packing.tokenized_pieces(docs, definition, 2, 100, ["doc_id"]).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) // 4 <= 100
        assert r.piece == 0 or r.length == 100
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(ODD_TEXTS)}


def test_sentencepiece_parity_and_round_trip(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    reference, model = SentencePieceProcessor(model_file=path), sentencepiece_codec.read_model(path)
    texts = [*ODD_TEXTS, *(made_up("aehinorst .,", 50, i) for i in range(50)), "  two  spaces ", "naïve café x"]
    encoded = sentencepiece_codec.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, ["doc_id"], verify=True)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: reference.encode(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(encoded, model).collect()}
    assert decoded == {i: reference.decode(reference.encode(t or "")) for i, t in enumerate(texts)}


def test_differences_from_the_library_are_errors(tokenizer_dir):
    model = sentencepiece_codec.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    codec = sentencepiece_codec.PieceCodec(model, verify=True)
    compared, compare = [], codec._compare
    codec._compare = lambda marked, ids: (compared.append(marked), compare(marked, ids))
    codec.encode_batch(["x \u2581\u2581indented"])
    assert any("\u2581\u2581indented" in text for text in compared)
    codec.normalized = lambda text: "\u2581other"
    with pytest.raises(ValueError, match="normalizer"):
        codec.encode_batch(["text"])


def test_every_text_of_a_batch_is_compared(tokenizer_dir):
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model")), verify=True)
    normalized = codec.normalized
    codec.normalized = lambda text: "\u2581other" if text == "wrong" else normalized(text)
    with pytest.raises(ValueError, match="normalizer"):
        codec.encode_batch(["right", "right", "wrong"])


def test_the_library_encodes_each_text_once(tokenizer_dir):
    codec = sentencepiece_codec.PieceCodec(sentencepiece_codec.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model")), verify=True)
    library, encoded = codec.reference, []
    codec.reference = SimpleNamespace(encode=lambda text, **options: (encoded.append(text), library.encode(text, **options))[1])
    texts = ["", "two words", " \u2581 ends with spaces  ", "", "two words \u2e31\u2581\u2581x", "日本語 🎉🎉", ""]
    for batch in (texts, [], [""], texts[::-1]):
        encoded.clear()
        found = codec.encode_batch(batch)
        assert encoded == batch
        assert [ids.tolist() for ids in found] == [library.encode(text) for text in batch]
    codec.decode = lambda ids: "other"
    with pytest.raises(ValueError, match="tokenizer"):
        codec.encode_batch(["unknown so far"])


def test_chat_layouts_become_one_template(spark):
    # made-up records in three layouts, read into one wide schema
    wide = ("id long, messages array<struct<role:string,content:string>>, prompt string, response string, instruction string, input string, "
            "output string, conversations array<struct<`from`:string,value:string>>")
    marks = r"<|end|> \<| \\ <|user|>"
    odd_role = "a|>\n<|b|>\\"
    records = spark.createDataFrame([
        (0, [("human", marks), (odd_role, "hi\n"), (None, None)], None, None, None, None, None, None),
        (1, None, "p", marks, None, None, None, None), (2, None, None, None, "do", "this", "done", None),
        (3, None, None, None, "do", None, "done", None), (4, [], None, None, None, None, None, None),
        (5, None, None, None, None, None, None, None),
        (6, None, None, None, None, None, None, [("human", marks), ("gpt", "hi\n"), (None, None)])], wide)
    expected = {0: [("human", marks), (odd_role, "hi\n"), ("", "")], 1: [("user", "p"), ("assistant", marks)],
                2: [("user", "do\n\nthis"), ("assistant", "done")], 3: [("user", "do"), ("assistant", "done")], 4: [], 5: None,
                6: [("user", marks), ("assistant", "hi\n"), ("", "")]}
    turns = chat_format.canonical_turns(records)
    assert {r.id: r.turns and [tuple(t) for t in r.turns] if r.turns is not None else None for r in turns.collect()} == expected
    made = chat_format.format_turns(turns).select("id", "segments", chat_format.read_turns(chat_format.training_text(F.col("segments"))).alias("read"))
    for r in made.collect():
        assert (None if r.read is None else [tuple(t) for t in r.read]) == expected[r.id]
        learned = [re.sub(r"(?s)\\(.)", r"\1", s.text) for s in r.segments or [] if s.loss]
        assert learned == [text for role, text in expected[r.id] or [] if role == "assistant"]
