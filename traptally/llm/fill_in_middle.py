"""Texts rearranged for fill-in-the-middle training, and back.

A text is cut into prefix, middle and suffix at two random units, and written so
that the middle comes last: ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or
``<S>suffix<P>prefix<M>middle`` (``spm``). Texts that are not drawn, that are empty or
that hold one of the marks stay as they are (``plain``), so every output can be
undone.

The units are found by one match of the repeated pattern over the whole text:
the regex library keeps every repetition of a group, so the ends of its captures
give the number of units and both cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from traptally.llm.textblocks import in_small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
CODE_POINT = "(?s:.)"
# Captures take about 130 bytes a character, so a longer text is matched in stretches.
STRETCH = 1 << 20

ADDED = {"n": LongType(), "form": StringType(), "prefix_chars": LongType(), "middle_chars": LongType(), "output": StringType()}


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2**32 for each row, from the SHA-256 of the seed and the key's text.

    They depend on nothing else, so a retried task gives the same output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def unit_ends(units: regex.Pattern, text: str, stretch: int = STRETCH) -> list[int]:
    """The end of every unit of ``text``; ``units`` is a pattern that repeats a group, ``(unit)*``.

    In a text longer than ``stretch`` the last unit of each stretch is matched
    again with what follows it, as the border may have cut it short.
    """
    if len(text) <= stretch:
        return units.fullmatch(text).ends(1)
    ends: list[int] = []
    at = 0
    while at < len(text):
        upto = min(at + stretch, len(text))
        found = units.fullmatch(text, at, upto).ends(1)
        ends += found[:-1] if upto < len(text) and len(found) > 1 else found
        at = ends[-1]
    return ends


def rearrange(text: str, units: regex.Pattern, drawn: list[int], percent: int, suffix_first: int) -> tuple:
    """The columns of :data:`ADDED` for one text."""
    ends = [0, *unit_ends(units, text)]
    n = len(ends) - 1
    if not text or drawn[2] % 100 >= percent or regex.search(MARK, text):
        return n, "plain", None, None, text
    start, end = sorted((ends[drawn[0] % len(ends)], ends[drawn[1] % len(ends)]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if drawn[3] % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, key: str = "doc_id", seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   unit: str = CODE_POINT) -> DataFrame:
    """Replace ``text`` by ``output``, its rearranged form, for every row of ``docs``.

    ``percent`` of the texts are rearranged, and ``suffix_first`` percent of these
    begin with the suffix. ``unit`` is a pattern that any text is a sequence of; cuts
    fall between units only. Also adds ``n`` (units), ``form``, and ``prefix_chars`` and
    ``middle_chars`` (code points, null in plain texts). A null text counts as
    empty. Rows with equal keys get equal draws, a null key counts as an empty
    one, and input columns with the added names are replaced.
    """
    units = regex.compile(f"({unit})*")
    kept = [c for c in docs.columns if c != "text" and c not in ADDED]
    carried = in_small_batches(docs).select(*kept, draws(key, seed).alias("_drawn"), F.coalesce("text", F.lit("")).alias("_text"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn, texts = batch.columns[-2:]
            rows = [rearrange(t.as_py(), units, d.as_py(), percent, suffix_first) for t, d in zip(texts, drawn)]
            made = zip(*rows) if rows else [[] for _ in ADDED]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *[pa.array(list(v), t) for v, t in zip(made, types)]], names=[*kept, *ADDED])

    return carried.mapInArrow(rearranged, StructType([*carried.schema.fields[:-2], *[StructField(k, t) for k, t in ADDED.items()]]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from the output and its form alone."""
    first, second, middle = (F.get(F.split(F.col(output), MARK, -1), i) for i in (1, 2, 3))
    return (F.when(F.col(form) == "psm", F.concat(first, middle, second))
             .when(F.col(form) == "spm", F.concat(second, middle, first)).otherwise(F.col(output)))
