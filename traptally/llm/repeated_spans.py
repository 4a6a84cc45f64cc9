"""Removal of long byte strings that occur more than once in a corpus, by prefix-free parsing.

Every string of ``length`` bytes holds a trigger: the position whose rolling hash
is smallest in it. Triggers depend on nearby bytes alone, so equal passages are
cut into equal phrases wherever they stand. A phrase that occurs twice makes all
strings in it repeated. The others go to a dictionary, each distinct phrase once
and with its count in the parse; phrases of one trigger are put in suffix order
together, where equal strings become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from traptally.llm.shingles import byte_values, mix, powers
from traptally.llm.textblocks import BLOCK_BYTES, in_small_batches, utf8_buffers
from traptally.session import materialize

_BASES = (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A99)


def rolling_sums(data: np.ndarray, which: int) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span of ``data``."""
    up, _ = powers(_BASES[which], 2 * BLOCK_BYTES)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(10 + which)[data] * up[:len(data)], dtype=np.uint64)])


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
    _, down = powers(_BASES[which], 2 * BLOCK_BYTES)
    return mix((sums[ends] - sums[starts]) * down[starts])


def phrase_runs(data: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, ...]:
    """Runs of start positions whose strings of ``length`` bytes share one trigger of ``trigger`` bytes.

    Returns the first start of each run, how many there are, the trigger's hash
    and a hash of all bytes that the run's strings cover.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = rolling_sums(data, 0)
    _, down = powers(_BASES[0], 2 * BLOCK_BYTES)
    count = len(data) - trigger + 1
    hashes = mix((sums[trigger:] - sums[:count]) * down[:count])
    # smallest hash first, leftmost position among equal ones
    bits = np.uint64(int(count).bit_length())
    ranked = (hashes >> bits << bits) | np.arange(count, dtype=np.uint64)
    width = length - trigger + 1
    padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
    padded[:count] = ranked
    table = padded.reshape(-1, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(after[:n], before[width - 1:width - 1 + n])
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    sizes = np.diff(np.append(starts, n))
    at = (lowest[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return starts, sizes, hashes[at], span_hash(rolling_sums(data, 1), starts, starts + sizes - 1 + length, 1)


def _document_runs(data: np.ndarray, length: int, trigger: int) -> list[tuple[np.ndarray, ...]]:
    """:func:`phrase_runs` of a whole text, block by block; no string is lost between two blocks."""
    found = []
    for at in range(0, max(len(data) - length + 1, 0), BLOCK_BYTES):
        starts, sizes, triggers, phrases = phrase_runs(data[at:at + BLOCK_BYTES + length - 1], length, trigger)
        found.append((starts + at, sizes, triggers, phrases))
    return found


def _parse(docs: DataFrame, length: int, trigger: int) -> DataFrame:
    """One row for each phrase of each document: where it is, its trigger and its hash."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                data, offsets = utf8_buffers(batch.column(1))
                keys, parts = [], []
                for row, key in enumerate(batch.column(0).to_pylist()):
                    for run in _document_runs(data[offsets[row]:offsets[row + 1]], length, trigger):
                        keys.append(np.full(len(run[0]), key, np.int64))
                        parts.append(run)
                if parts:
                    starts, sizes, triggers, phrases = (np.concatenate(x) for x in zip(*parts, strict=True))
                    yield pa.record_batch({
                        "document": np.concatenate(keys), "start": starts, "strings": sizes.astype(np.int32),
                        "trigger": triggers.view(np.int64), "phrase": phrases.view(np.int64)})

    return docs.select("document", "text").mapInArrow(parse, "document long, start long, strings int, trigger long, phrase long")


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """The rank of each position among all, by the ``length`` bytes from there on; equal strings share a rank.

    Ranks of short prefixes are paired to ranks of longer ones until they reach
    ``length``. What lies beyond the end counts as zero bytes.
    """
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    known = min(8, length)
    value = np.zeros(len(padded) - 8, np.uint64)
    for k in range(known):
        value = (value << np.uint64(8)) | padded[k:k + len(value)]
    ranks = np.unique(value, return_inverse=True)[1].astype(np.uint64)
    while known < length:
        step = min(known, length - known)
        later = np.concatenate([ranks[step:], np.zeros(step, np.uint64)])
        ranks = np.unique((ranks << np.uint64(32)) | later, return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks[:len(text)].astype(np.int64)


def _intervals(documents: np.ndarray, starts: np.ndarray, length: int) -> pd.DataFrame:
    """Repeated strings, given by document and ascending start, as byte ranges; neighbours are joined."""
    fresh = np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(documents) != 0)]) if len(starts) else np.zeros(0, bool)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return pd.DataFrame({"document": documents[first], "begin": starts[first], "end": starts[last] + length})


def _in_suffix_order(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of the strings in single phrases that other phrases hold too."""
    sizes = rows["bytes"].map(len).to_numpy()
    ranks = suffix_ranks(np.frombuffer(b"".join(rows["bytes"]), np.uint8), length)
    strings = rows["strings"].to_numpy()
    phrase = np.repeat(np.arange(len(rows)), strings)
    nth = np.arange(len(phrase)) - np.repeat(np.cumsum(strings) - strings, strings)
    found = ranks[(np.cumsum(sizes) - sizes)[phrase] + nth]
    copies = rows["copies"].to_numpy()
    times = np.bincount(found, np.minimum(copies, 2)[phrase])
    repeated = (times[found] > 1) & (copies[phrase] == 1)
    phrase, nth = phrase[repeated], nth[repeated]
    return _intervals(rows["document"].to_numpy()[phrase], rows["start"].to_numpy()[phrase] + nth, length)


def _by_string(phrases: DataFrame, length: int) -> DataFrame:
    """The same for triggers with too many phrases for one task: their strings are counted one by one by hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, n = np.frombuffer(row["bytes"], np.uint8), row["strings"]
                at = np.arange(n)
                hashes = [span_hash(rolling_sums(data, k), at, at + length, k).view(np.int64) for k in (0, 1)]
                yield pa.record_batch({"string1": hashes[0], "string2": hashes[1], "document": np.full(n, row["document"]),
                                       "start": row["start"] + at, "copies": np.full(n, row["copies"])})

    strings = phrases.select("bytes", "strings", "document", "start", "copies").mapInArrow(
        split, "string1 long, string2 long, document long, start long, copies long")
    repeated = strings.groupBy("string1", "string2").agg(F.sum("copies").alias("times")).where("times > 1")
    return strings.where("copies = 1").join(repeated, ["string1", "string2"]).select(
        "document", F.col("start").alias("begin"), (F.col("start") + length).alias("end"))


def _repeated_ranges(docs: DataFrame, length: int, trigger: int, hot: int) -> DataFrame:
    """``document``, ``begin`` and ``end`` of byte ranges that repeated strings cover; ranges may overlap."""
    parse = materialize(_parse(docs, length, trigger), "parse")
    # counts are written before they are joined, so that the join can split frequent triggers
    twice = materialize(parse.groupBy("trigger").count().where("count > 1").select("trigger"), "shared-triggers")
    shared = materialize(parse.join(twice, "trigger"), "shared-phrases")
    dictionary = materialize(shared.groupBy("trigger", "phrase", "strings").agg(
        F.count("*").alias("copies"), F.min(F.struct("document", "start")).alias("at")), "dictionary")
    whole = shared.join(dictionary.where("copies > 1").select("trigger", "phrase", "strings"), ["trigger", "phrase", "strings"]).select(
        "document", F.col("start").alias("begin"), (F.col("start") + F.col("strings") + (length - 1)).alias("end"))

    # Phrases that are alone with their trigger share no string with others.
    variants = materialize(dictionary.groupBy("trigger").agg(F.count("*").alias("variants")).where("variants > 1"), "variants")
    compared = dictionary.join(variants, "trigger").select("trigger", "strings", "copies", "variants", "at.*")
    places = compared.groupBy("document").agg(F.collect_list(F.struct("trigger", "start", "strings", "copies", "variants")).alias("phrases"))
    # one row of several equal ones is enough to read a phrase from
    cut = docs.join(places, "document").select("document", F.col("text").cast("binary").alias("text"), F.explode("phrases").alias("p")).select(
        "document", "p.*", F.substring("text", (F.col("p.start") + 1).cast("int"), F.col("p.strings") + (length - 1)).alias("bytes"))
    phrases = materialize(cut.dropDuplicates(["document", "start"]), "phrases")
    cells = phrases.where(F.col("variants") <= hot).count() // 2000 + 1
    ordered = phrases.where(F.col("variants") <= hot).groupBy(F.pmod("trigger", F.lit(cells)).alias("cell")).applyInPandas(
        lambda rows: _in_suffix_order(rows, length), "document long, begin long, end long")
    return whole.union(ordered).union(_by_string(phrases.where(F.col("variants") > hot), length))


def merged_ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching ranges joined, in ascending order."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    fresh = np.concatenate([[True], begins[1:] > reach[:-1]]) if len(begins) else np.zeros(0, bool)
    first = np.flatnonzero(fresh)
    return begins[first], reach[np.append(first[1:], len(begins))[:len(first)] - 1]


def widened_to_characters(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of UTF-8 bytes that take in the whole of the characters at their borders."""
    data = np.frombuffer(text + b"\0", np.uint8)
    begins, ends = begins.copy(), ends.copy()
    for _ in range(3):  # a character has up to three bytes after its first
        begins -= (data[begins] & 0xC0 == 0x80) & (begins > 0)
        ends += data[ends] & 0xC0 == 0x80
    return merged_ranges(begins, ends)


def remove_repeats(docs: DataFrame, length: int = 200, trigger: int = 32, hot: int = 20_000, whole_characters: bool = False) -> DataFrame:
    """Cut from every text the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``. Texts are UTF-8 bytes, null texts are
    empty, and no string crosses documents. All strings are judged on the input,
    so every copy of a passage goes. Other columns pass through; ``text`` is
    replaced by ``kept`` (binary: a cut may fall inside a character), and
    ``n_spans``, the number of separate ranges removed, is added. With
    ``whole_characters`` a character that a cut would split goes as a whole.
    ``hot`` is how many phrases of one trigger a task compares at most.
    """
    columns = [c for c in docs.columns if c not in ("text", "kept", "n_spans", "document")]
    text = F.coalesce("text", F.lit(""))
    # equal rows share a key: each counts as an occurrence, and all are cut alike
    keyed = in_small_batches(docs).select(*columns, text.alias("text"), F.xxhash64("doc_id", text).alias("document"))
    ranges = _repeated_ranges(keyed.select("document", "text"), length, trigger, hot)
    spans = ranges.groupBy("document").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = [], []
            for data, ranges in zip(batch.column(len(columns)), batch.column(len(columns) + 1), strict=True):
                value, found = data.as_py(), ranges.values
                if found is None or not len(found):
                    kept.append(value)
                    numbers.append(0)
                    continue
                begins, ends = merged_ranges(*(found.field(k).to_numpy() for k in (0, 1)))
                if whole_characters:
                    begins, ends = widened_to_characters(value, begins, ends)
                kept.append(b"".join(value[a:b] for a, b in zip([0, *ends], [*begins, len(value)], strict=True)))
                numbers.append(len(begins))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(numbers, pa.int32())], names=[*columns, "kept", "n_spans"])

    joined = keyed.join(spans, "document", "left").select(*columns, F.col("text").cast("binary").alias("text"), "spans")
    return joined.mapInArrow(cut, StructType([
        *joined.schema.fields[:-2], StructField("kept", BinaryType()), StructField("n_spans", IntegerType())]))
