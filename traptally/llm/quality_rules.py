"""Rule-based quality filtering with thresholds that adapt to each language and source.

Each document gets a few counts. Mergeable quantile sketches of the derived
ratios, one per language and source, give fences that replace fixed cutoffs, and
a join applies them. All of it is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traptally.session import materialize

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Fence:
    """A ratio is an outlier above its upper quartile by ``spread`` interquartile ranges and ``slack``.

    ``slack`` keeps documents when nearly all others share one value.
    """

    name: str
    slack: float
    spread: float = 4.0


FENCES = (
    Fence("symbols_per_word", slack=0.15),
    Fence("dup_lines_per_word", slack=0.1),
    Fence("chars_per_word", slack=1.5),
)


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeated_starts(keys: str) -> Column:
    """Ascending positions in the array ``keys`` whose value occurs at another position too."""
    placed = F.sort_array(F.transform(F.col(keys), lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    # one-element array and transform: the sorted pairs are computed once and then looked up by index
    twice = F.transform(F.array(placed), lambda pairs: F.filter(
        pairs, lambda pair, i: F.coalesce(F.get(pairs, i - 1)["key"] == pair["key"], F.lit(False))
        | F.coalesce(F.get(pairs, i + 1)["key"] == pair["key"], F.lit(False))))[0]
    return F.sort_array(F.transform(twice, lambda pair: pair["at"]))


def _covered(starts: Column) -> Column:
    """How many positions the windows that begin at the ascending ``starts`` cover together."""
    first = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda so_far, at: F.struct(
        (so_far["total"] + F.least(F.lit(WINDOW), at - so_far["last"])).alias("total"), at.alias("last")),
        lambda end: end["total"])


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of :data:`COUNTS` for the whole ``text`` of each row.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside 5-word
    windows that occur at least twice. A null text counts as empty: all are 0.
    Input columns with these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [c for c in docs.columns if c not in COUNTS]
    dense = _without(text, SPACES)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    counted = docs.select(
        *kept, F.length(dense).cast("long").alias("word_chars"),
        (F.length(dense) - F.length(_without(dense, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"))
    word = F.col("_words")
    windows = F.when(F.size(word) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word) - WINDOW), lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])))
    hashed = counted.select(
        *kept, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), windows.alias("_windows"))
    repeats = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered(_repeated_starts("_windows")))
    return hashed.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fewer than 10 words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _upper_fences(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each group with the highest acceptable value of every ratio."""
    limits = []
    for fence in FENCES:
        low, high = (F.expr(f"kll_sketch_get_quantile_double({fence.name}, {q}D)") for q in (0.25, 0.75))
        limits.append((high + fence.spread * (high - low) + fence.slack).alias(f"max_{fence.name}"))
    return sketches.select(*keys, *limits)


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Fences for each language and source, from quantile sketches of the documents that pass the base rules.

    Returns ``lang_key``, ``source_key`` and one ``max_`` column per ratio: the higher of
    the group's own fence and that of its language, whose sketch is merged from those
    of its sources. Code or tables differ from prose, so their own fence counts; few
    documents tell little, so what is common in the language passes everywhere. The
    rule is the same for groups of any size. Null languages and sources form groups
    of their own.
    """
    ratios = _ratios()
    by_source = materialize(
        measured.where(~base_failed()).groupBy(*_group_keys()).agg(
            *[F.kll_sketch_agg_double(ratios[f.name]).alias(f.name) for f in FENCES]), "sketches")
    by_language = _upper_fences(by_source.groupBy("lang_key").agg(
        *[F.kll_merge_agg_double(f.name).alias(f.name) for f in FENCES]), ["lang_key"])
    limits = [f"max_{f.name}" for f in FENCES]
    groups = _upper_fences(by_source, ["lang_key", "source_key"]).join(
        by_language.select("lang_key", F.struct(*limits).alias("general")), "lang_key")
    return groups.select("lang_key", "source_key", *[
        F.greatest(x, f"general.{x}").alias(x) for x in limits])


def _group_keys() -> list[Column]:
    return [F.coalesce(F.col(c), F.lit("\x00")).alias(f"{c}_key") for c in ("lang", "source")]


def judge(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: whether a row passes the base rules and every fence of its group."""
    ratios = _ratios()
    within = F.lit(True)
    for fence in FENCES:
        within &= F.coalesce(ratios[fence.name] <= F.col(f"max_{fence.name}"), F.lit(True))
    added = ["base_failed", "kept"]
    columns = [c for c in measured.columns if c not in added]
    return measured.select(*columns, *_group_keys()).join(thresholds, ["lang_key", "source_key"], "left").select(
        *columns, base_failed().alias("base_failed"), (~base_failed() & within).alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure ``docs`` (columns ``text``, ``lang``, ``source`` and any others) and judge them by adaptive fences.

    The measured rows are written once to the shared checkpoint folder, so the
    thresholds and the verdicts come from one pass over the texts. An empty
    table gives an empty result.
    """
    measured = materialize(measure(docs), "measured")
    return judge(measured, materialize(adaptive_thresholds(measured), "thresholds"))
