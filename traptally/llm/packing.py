"""Packing tokenised documents into training sequences of a fixed length.

Spark tokenises, cuts and numbers the pieces. Pieces of one length are
interchangeable, so only the histogram of lengths is planned centrally: its size
is bounded by the sequence length, whatever the number of documents. The plan
then comes back to the pieces as a lookup by length and rank.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from traptally.llm.textblocks import in_small_batches
from traptally.session import materialize

# The split pattern that byte-level pre-tokenisers use by default.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a tokenizer given as JSON text.

    The ids are those of the tokenizers library, which reads the string of a special
    token inside a text as that token. A plain byte-level vocabulary whose merges come
    in id order is run by a faster library with the same ids; texts with such
    strings, whatever that library can't take, and any other tokenizer go through the
    tokenizers library.
    """
    loaded = []  # on first use, as few texts need it

    def general(text: str) -> np.ndarray:
        if not loaded:
            loaded.append(Tokenizer.from_str(definition))
        return np.array(loaded[0].encode(text, add_special_tokens=False).ids, np.uint32)

    spec = json.loads(definition)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges") and not model.get("end_of_word_suffix") and not model.get("continuing_subword_prefix"))
    if not plain:
        return general
    merged = [model["vocab"].get("".join(m) if isinstance(m, list) else m.replace(" ", "", 1), -1) for m in model["merges"]]
    if merged != sorted(set(merged)):
        return general
    alphabet = _byte_alphabet()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special):
            return general(text)
        try:
            return np.asarray(fast.encode_to_numpy(text, disallowed_special=()), np.uint32)
        except (ValueError, UnicodeError):  # texts on which its pattern engine gives up
            return general(text)

    return encode


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be passed on to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int, keep: list[str]) -> DataFrame:
    """Tokenise the whole ``text`` of each row, add ``end_id`` and cut what is longer than ``max_tokens``.

    A null text counts as empty and gives the end token alone. The first piece of
    a cut document is the short one. Returns the columns ``keep`` and ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit).
    """
    carried = in_small_batches(docs).select(*keep, F.col("text").alias("_text"))
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition.value)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows, pieces, starts, ids = [], [], [], []
                for row in range(first, min(first + 1000, batch.num_rows)):
                    tokens = np.concatenate([encode(batch.column(len(keep))[row].as_py() or ""), end])
                    bounds = [0, *range(len(tokens) % max_tokens or max_tokens, len(tokens) + 1, max_tokens)]
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                        rows.append(row)
                        pieces.append(i)
                        starts.append(a)
                        ids.append(tokens[a:b].astype("<u4").tobytes())
                lengths = pa.array([len(x) // 4 for x in ids], pa.int32())
                carried_rows = batch.select(range(len(keep))).take(pa.array(rows, pa.int64())) if keep else None
                yield pa.RecordBatch.from_arrays(
                    [*(carried_rows.columns if keep else []), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), lengths,
                     pa.array(ids, pa.binary())], names=[*keep, "piece", "start", "length", "ids"])

    return carried.mapInArrow(cut, StructType([
        *carried.schema.fields[:-1], StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("length", IntegerType()), StructField("ids", BinaryType())]))


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold: tokens, documents, and attention cost (the sum of squared lengths).

    Zero leaves a capacity as wide as the tokens allow. ``weights`` weigh the
    three in the choice, each relative to its capacity.
    """

    tokens: int = 1024
    documents: int = 0
    attention: int = 0
    weights: tuple[float, float, float] = (1.0, 0.0, 0.1)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def plan_sequences(counts: np.ndarray, capacities: Capacities) -> dict[str, np.ndarray]:
    """Fill sequences with ``counts[n]`` pieces of each length n.

    The open sequence takes, among the lengths that keep every residual capacity
    at zero or above, the one with the largest weighted dot product with the
    residual (rule "dot") or the one that leaves the residual with the smallest
    weighted norm ("norm"). A finished pattern repeats for as long as its pieces
    last, so the work depends on the number of lengths only. Returns runs: pieces
    ``rank`` to ``rank + times - 1`` of a ``length`` go to the sequences from
    ``sequence`` on, at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    limits = capacities.limits()
    sizes = np.arange(len(left), dtype=np.int64)
    items = np.stack([sizes, np.ones_like(sizes), sizes**2], axis=1)
    if left[(items > limits).any(axis=1)].any() or left[:1].any():
        raise ValueError("a piece is empty or exceeds a capacity by itself")
    weights = np.asarray(capacities.weights) / limits.astype(float) ** 2
    used = np.zeros_like(left)
    runs, sequence = [], 0
    while left.any():
        residual, inside, pattern, offset = limits.copy(), np.zeros_like(left), [], 0
        while True:
            fits = np.flatnonzero((left > inside) & (items <= residual).all(axis=1))
            if not len(fits):
                break
            score = items[fits] @ (weights * residual) if capacities.rule == "dot" else -((residual - items[fits]) ** 2 @ weights)
            size = int(fits[int(np.argmax(score))])
            pattern.append((size, offset, int(inside[size])))
            inside[size] += 1
            offset += size
            residual = residual - items[size]
        held = np.flatnonzero(inside)
        times = int((left[held] // inside[held]).min())
        runs += [(size, used[size] + nth * times, times, sequence, at) for size, at, nth in pattern]
        used[held] += inside[held] * times
        left[held] -= inside[held] * times
        sequence += times
    table = np.array(runs, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "rank", "times", "sequence", "offset"), table.T, strict=True))


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add the task that made each row and the row's number among those of its length there."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            found, first, n = np.unique(lengths[order], return_index=True, return_counts=True)
            before = np.array([seen.get(int(x), 0) for x in found], np.int64)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(first - before, n)
            seen |= {int(x): int(b + c) for x, b, c in zip(found, before, n, strict=True)}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(nth)],
                names=[*batch.schema.names, "_part", "_nth"])

    schema = StructType([*pieces.schema.fields, StructField("_part", IntegerType()), StructField("_nth", LongType())])
    return pieces.mapInArrow(number, schema)


def pack(pieces: DataFrame, capacities: Capacities | None = None) -> DataFrame:
    """Give every row a place: its ``sequence_id`` and its ``offset`` there, without gaps from 0.

    ``pieces`` needs a column ``length`` of at least 1 and at most the token
    capacity. All other columns pass through; ``sequence_id`` and ``offset`` are
    replaced if present. The numbered rows are written once to the shared
    checkpoint folder, so that repeated tasks can't change a place. Each task gets
    the counts by length of all tasks (8 KB for each at 1,024 tokens), so the pieces
    themselves are neither sorted nor shuffled.
    """
    capacities = capacities or Capacities()
    rows = materialize(_numbered(pieces.drop("sequence_id", "offset")), "pieces")
    counts = rows.groupBy("_part", "length").agg(F.count("*").alias("n")).toArrow()
    part, length, n = (counts.column(c).to_numpy() for c in ("_part", "length", "n"))
    made = np.zeros((part.max(initial=-1) + 1, capacities.tokens + 1), np.int64)
    made[part, length] = n
    # by task and length, how many pieces of that length earlier tasks made
    before = made.cumsum(axis=0) - made
    plan = rows.sparkSession.sparkContext.broadcast((before, plan_sequences(made.sum(axis=0), capacities)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, runs = plan.value
        # one ascending number for length and rank
        width = int(max(runs["rank"].max(initial=0), 1) + runs["times"].max(initial=0) + 1)
        keys = runs["length"] * width + runs["rank"]
        for batch in batches:
            length, part, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False).astype(np.int64)
                                 for c in ("length", "_part", "_nth"))
            rank = before[part, length] + nth
            run = np.searchsorted(keys, length * width + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(runs["sequence"][run] + rank - runs["rank"][run]), pa.array(runs["offset"][run])],
                names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    schema = StructType([*rows.schema.fields[:-2], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return rows.mapInArrow(place, schema)
