"""From raw documents to packed training sequences, in stages that each write a table.

``run(spark, data_dir)`` applies the stages to ``documents.parquet`` in ``data_dir``.
Each stage reads what the one before kept and returns the same columns, but for the
last, which returns token sequences. Columns that the documents have besides stay as
they are, whatever their names. An empty table gives an empty one.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traptally.llm import jaccard_join, language_id, packing, quality_rules, repeated_spans
from traptally.session import intermediate_tables, materialize

# Below this probability a language is a guess.
MIN_LANGUAGE_SCORE = 0.3
# What the stages read and change; other columns are only carried along.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carries_other_columns(stage: Stage) -> Stage:
    """Give other columns neutral names during a stage, so they can't clash with those of its operator."""

    @functools.wraps(stage)
    def carried(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        neutral = [f"_carried_{i}" for i in range(len(others))]
        done = stage(spark, docs.withColumnsRenamed(dict(zip(others, neutral, strict=True))), data_dir)
        return done.withColumnsRenamed(dict(zip(neutral, others, strict=True))).select(docs.columns)

    return carried


@carries_other_columns
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told.

    Null texts and those without letters go. Equal texts are judged alike. If no
    document has a ``lang`` to learn from, no language can be told and all go.
    """
    # with the id, copies of a text are drawn one by one
    model = language_id.fit_language_model(docs.where(F.col("lang").isNotNull()), order=F.xxhash64("doc_id", "text"))
    judged = language_id.identify_languages(docs, model)
    return judged.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


@carries_other_columns
def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the fences of their language and source.

    Null and empty texts fail the base rules. Documents without a language or a
    source form a group of their own.
    """
    return quality_rules.quality_verdicts(docs).where("kept").select(docs.columns)


@carries_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles.

    Of repeated rows one stays. Texts without a word, null ones too, are no copies
    of each other and all stay.
    """
    rows, links = jaccard_join.similar_documents(docs)
    return rows.join(links.where("node = component").select("node"), "node", "left_semi").select(docs.columns)


@carries_other_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; all documents stay.

    A character that a cut would split goes as a whole. Null texts become empty.
    """
    cut = repeated_spans.remove_repeats(docs, whole_characters=True)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1,024 tokens.

    A null or empty text gives its end token only. The tokenizer file lies in the
    folder named by the environment variable TOKENIZER_DIR.
    """
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.tokenized_pieces(docs.select("doc_id", "text"), tokenizer, end_id=2, max_tokens=1024, keep=["doc_id"]))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences; no other table of the run stays on disk."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with intermediate_tables(spark) as keep_last:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
            keep_last()
    return docs
