"""Jobs that apply the operators of this package to the whole tables of a data folder.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``
and the other tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.llm import (
    embedding_neighbours,
    fill_in_middle,
    html_text,
    jaccard_join,
    language_id,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    repeated_spans,
    sentencepiece_codec,
    warc,
)
from traptally.session import materialize, scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(modulus: int) -> F.Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the calibrated
    probability of that language; ``und`` and 0 for texts without letters.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"))
    learned = docs.where(~F.col("held_out") & F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    model = language_id.fit_language_model(learned, order=F.col("doc_id"))
    return language_id.identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the adaptive quality rules.

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    # the texts are needed for measuring only
    measured = materialize(quality_rules.measure(docs).drop("text"), "measured")
    thresholds = materialize(quality_rules.adaptive_thresholds(measured), "thresholds")
    return quality_rules.judge(measured, thresholds).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of the four fifths that are not held out.

    Returns ``doc_id``, ``held_out``, ``score`` (higher is better) and
    ``predicted``, which is 1 from a score of 0.3.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"))
    measured = materialize(quality_classifier.with_statistics(docs, ["doc_id", "held_out"]), "statistics")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    labelled = measured.where(~F.col("held_out")).join(labels, "doc_id")
    trees = quality_classifier.fit_from_table(labelled, F.col("doc_id"))
    scored = quality_classifier.score_documents(measured, trees)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page: ``page_id``, ``url`` and ``text``."""
    return html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    little-endian ids), ``sequence_id`` and ``offset``. The byte-level tokenizer
    file is read from ``tokenizer_dir``, by default the folder named by the
    environment variable TOKENIZER_DIR.
    """
    tokenizer = packing.read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"), tokenizer, end_id=2, max_tokens=1024, keep=["doc_id"])
    placed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece token ids of every document: ``doc_id``, ``n_tokens`` and ``ids``.

    The model file is read from ``tokenizer_dir``, by default the folder named by
    the environment variable TOKENIZER_DIR. Tasks check the ids of every text
    against the SentencePiece library.
    """
    model = sentencepiece_codec.read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode_texts(_table(spark, data_dir, "documents"), model, ["doc_id"], verify=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    return embedding_neighbours.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles.

    Returns one row per document: ``doc_id``, ``n_links`` (documents linked
    directly), ``class_id`` (a document id that all of a class share) and ``kept``
    (one document of each class).
    """
    rows, links = jaccard_join.similar_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))
    ids = rows.select("doc_id", "node")
    return ids.join(links, "node").join(ids.select(F.col("doc_id").alias("class_id"), F.col("node").alias("component")), "component").select(
        "doc_id", "n_links", "class_id", (F.col("node") == F.col("component")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that occur elsewhere are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the bytes that stay.
    """
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return repeated_spans.remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page to WARC archives, read them back and tell how each page is stored.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full page,
    ``record_type`` (``response``, or ``revisit`` for all but one of equal pages) and
    ``refers_to``, the page that a revisit names. Bytes and digests of stored pages are
    taken from what was read, those of revisits from their headers.
    """
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    stored = F.col("payload").isNotNull()
    return warc.read_archives(spark, path).select(
        warc.key_of(F.col("record_id")).try_cast("long").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, warc.sha1_base32(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", warc.key_of(F.col("refers_to")).try_cast("long").alias("refers_to"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of documents in short: their number, the longest one and digests.

    Returns ``doc_id`` and ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1,000
    times length / period) of the longest run, the first of equally long ones, null
    without runs; ``runs_sha256`` of all runs, a line each, and ``collapsed_sha256`` of
    the text that keeps one period of each.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.longest")).alias("length"),
        F.col("best.period").alias("period"), F.floor(-1000 * F.col("best.longest") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and what can be rebuilt from it.

    Returns ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and the
    digests ``output_sha256`` and ``restored_sha256`` (of the text rebuilt from output and form).
    """
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))
