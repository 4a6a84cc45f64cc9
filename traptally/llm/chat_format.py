r"""Chat records of mixed layouts as one training template, with DataFrame operations only.

A record's layout is told by a hash of its nested field paths, which selects a
declarative mapping to canonical turns. The template writes each turn as
``<|role|>``, a line break, the text, ``<|end|>`` and a line break. Inside roles
and texts ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``, so no text can pass for
a mark and every text can be read back exactly; in roles, ``|>`` becomes ``|\>`` too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"

# Field paths of a layout, and its turns in order: pairs of role and text, or the fields of one message.
LAYOUTS: dict[tuple[str, ...], tuple] = {
    ("messages[].role", "messages[].content"): ("messages", "role", "content"),
    ("messages[].role", "messages[].text"): ("messages", "role", "text"),
    ("conversations[].from", "conversations[].value"): ("conversations", "from", "value"),
    ("conversation[].role", "conversation[].content"): ("conversation", "role", "content"),
    ("prompt", "response"): (("user", "prompt"), ("assistant", "response")),
    ("prompt", "completion"): (("user", "prompt"), ("assistant", "completion")),
    ("system", "prompt", "response"): (("system", "system"), ("user", "prompt"), ("assistant", "response")),
    ("question", "answer"): (("user", "question"), ("assistant", "answer")),
    ("instruction", "output"): (("user", "instruction"), ("assistant", "output")),
    ("instruction", "input", "output"): (("user", ("instruction", "input")), ("assistant", "output")),
    ("instruction", "response"): (("user", "instruction"), ("assistant", "response")),
    ("instruction", "context", "response"): (("user", ("instruction", "context")), ("assistant", "response")),
}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}

_KNOWN = {path for paths in LAYOUTS for path in paths}


def field_paths(name: str, kind: DataType) -> list[str]:
    """The paths of all leaves below a field; ``[]`` stands for the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return [path for f in kind.fields for path in field_paths(f"{name}.{f.name}", f.dataType)]
    return [name]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def layout_fingerprint(records: DataFrame) -> Column:
    """A hash of the field paths that a row fills, among those that some layout uses.

    A column that is null in a row does not count, so tables that were read from
    mixed files into one wide schema keep the layout of each row.
    """
    filled = []
    for f in records.schema.fields:
        paths = [p for p in field_paths(f.name, f.dataType) if p in _KNOWN]
        if paths:
            filled.append(F.when(F.col(f.name).isNotNull(), F.array(*map(F.lit, paths))).otherwise(F.array().cast("array<string>")))
    return _fingerprint(F.flatten(F.array(*filled)) if filled else F.array().cast("array<string>"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _common_name(speaker: Column) -> Column:
    """The role of a speaker in layouts that name who a turn is ``from``."""
    return F.coalesce(F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])[speaker], speaker)


def _turns(mapping: tuple) -> Column:
    if isinstance(mapping[0], str):
        column, role, text = mapping
        return F.transform(F.col(column), lambda m: _turn(_common_name(F.coalesce(m[role], F.lit(""))) if role == "from" else m[role], m[text]))
    parts = [(role, (fields,) if isinstance(fields, str) else fields) for role, fields in mapping]
    return F.array(*[_turn(F.lit(role), F.concat_ws("\n\n", *[F.nullif(F.col(c), F.lit("")) for c in fields])) for role, fields in parts])


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns``, an array of ``role`` and ``text``, by the mapping of each row's layout.

    Roles stay as they are, but for layouts that name a speaker (``from``). Null roles
    and texts become empty. ``turns`` is null where no layout matches.
    Other columns pass through; an input column ``turns`` is replaced.
    """
    present = {p for f in records.schema.fields for p in field_paths(f.name, f.dataType)}
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    found = layout_fingerprint(records)
    for paths, mapping in LAYOUTS.items():
        if present.issuperset(paths):
            turns = F.when(found == _fingerprint(F.array(*map(F.lit, paths))), _turns(mapping)).otherwise(turns)
    return records.withColumn("turns", turns)


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPEN), F.lit("<\\|"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("|>"), F.lit("|\\>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``segments``, the formatted conversation in pieces, each with its loss mask.

    A segment is a struct of ``text`` and ``loss``; their texts joined are the
    training text. ``loss`` holds for the texts of the role ``learned`` alone,
    without marks. Null turns give null segments, no turns an empty array.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(OPEN), escape_role(t["role"]), F.lit(CLOSE)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == learned), segment(F.lit(END), F.lit(False))))
    return conversations.withColumn("segments", F.flatten(parts)).drop("turns")


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``canonical_turns`` gave them."""
    parts = F.split(formatted, r"<\|end\|>\n")
    whole = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))  # what follows the last mark is empty

    def border(part: Column) -> Column:
        return F.locate(CLOSE, part)

    return F.transform(whole, lambda part: F.struct(
        unescape(F.substring(part, F.lit(len(OPEN) + 1), border(part) - len(OPEN) - 1)).alias("role"),
        unescape(F.substring(part, border(part) + len(CLOSE), F.length(part))).alias("text")))


def conversations_from_rows(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row per turn, in the layout of ``messages``.

    Turns are ordered by ``turn``; rows that share a number follow in the order
    of role and text, and rows without one come first.
    """
    return rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda m: F.struct(m["role"], m["text"])).alias("messages"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format a table with a row per turn and describe what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of every
    turn, each followed by a line break), ``loss_chars`` and ``loss_sha256`` (of the
    unescaped text under the loss mask) and ``formatted_chars``.
    """
    made = format_turns(canonical_turns(conversations_from_rows(rows))).select(
        "conv_id", training_text(F.col("segments")).alias("formatted"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("learned"))
    read = made.withColumn("turns", read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
