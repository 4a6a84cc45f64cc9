"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and is evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from traptally import schemas

ANONYMOUS_PREFIX = "not-logged-in"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- identity ------------------------------------------------------------------

def is_registered(user_name="user_name") -> Column:
    """Registered volunteers are all whose name lacks the anonymous prefix."""
    return ~col(user_name).startswith(ANONYMOUS_PREFIX)


def subject_id(subject_ids="subject_ids", subject_data="subject_data") -> Column:
    """The classified subject: ``subject_ids``, else the single key of ``subject_data``.

    Legacy rows name the subject only as the key of the subject_data object.
    A key that is not an integer, or an object with several keys, gives NULL.
    """
    keys = F.json_object_keys(col(subject_data))
    from_key = F.when(F.size(keys) == 1, F.get(keys, 0).try_cast("bigint"))
    return F.coalesce(col(subject_ids), from_key)


# --- versions ------------------------------------------------------------------

_VERSION_PATTERN = r"^([0-9]+)\.([0-9]+)$"


def version_major(version="workflow_version") -> Column:
    """Integer before the dot of a ``major.minor`` version; NULL if not two integers."""
    v = col(version)
    return F.when(v.rlike(_VERSION_PATTERN),
                  F.regexp_extract(v, _VERSION_PATTERN, 1).try_cast("int"))


def version_minor(version="workflow_version") -> Column:
    """Integer after the dot of a ``major.minor`` version; NULL if not two integers."""
    v = col(version)
    return F.when(v.rlike(_VERSION_PATTERN),
                  F.regexp_extract(v, _VERSION_PATTERN, 2).try_cast("int"))


# --- metadata --------------------------------------------------------------------

def metadata_struct(metadata="metadata") -> Column:
    """``metadata`` parsed once into (started_at, finished_at, live_project) text/boolean."""
    return F.from_json(col(metadata), schemas.METADATA_JSON)


def iso_time(text) -> Column:
    """ISO-8601 text (``2025-03-06T02:29:19.573Z``) as a timestamp; NULL if unparsable."""
    return F.try_to_timestamp(col(text))


def live_flag(metadata="metadata") -> Column:
    """True only when metadata parses and holds ``"live_project": true``."""
    return F.coalesce(metadata_struct(metadata).getField("live_project"), F.lit(False))


def duration_micros(started, finished) -> Column:
    """Browser-measured duration in microseconds (finish minus start)."""
    return F.unix_micros(col(finished)) - F.unix_micros(col(started))


def with_metadata_times(df, metadata="metadata"):
    """Add ``started_at``, ``finished_at``, ``live_project`` parsed from metadata."""
    m = "__meta"
    return (df.withColumn(m, metadata_struct(metadata))
              .withColumn("started_at", iso_time(F.col(m).getField("started_at")))
              .withColumn("finished_at", iso_time(F.col(m).getField("finished_at")))
              .withColumn("live_project", F.col(m).getField("live_project"))
              .drop(m))


# --- annotations ----------------------------------------------------------------

def is_json_array(text) -> Column:
    """True when ``text`` parses as a JSON array (an object or bad text is not)."""
    return F.json_array_length(col(text)).isNotNull()


def annotation_tasks(annotations="annotations") -> Column:
    """Annotations as ``array<struct<task, value>>``; NULL unless the text is a JSON array.

    ``value`` keeps the raw JSON text of lists and objects, or the plain text of
    a string answer.
    """
    a = col(annotations)
    return F.when(is_json_array(a), F.from_json(a, schemas.ANNOTATIONS_JSON))


def mark_list(value) -> Column:
    """A task value as a list of marks; NULL unless the value is a JSON array."""
    v = col(value)
    return F.when(is_json_array(v), F.from_json(v, schemas.MARK_LIST_JSON))


def empty_answers() -> Column:
    return F.expr("cast(map() as map<string,string>)")


# --- text ---------------------------------------------------------------------------

# Characters removed from label texts when making column names: ASCII
# punctuation except '$' and '&' (underscores are removed too).
SLUG_DELETED_CHARS = "!\"#%'()*+,-./:;<=>?@[\\]^_`{|}~"


def label_slug(label) -> Column:
    """Column-safe short name for a label text.

    Lower-case; delete punctuation (keeping ``$`` and ``&``); spaces and new
    lines become ``_``; collapse ``__`` twice; shorten names over 35 characters
    to first 16 + ``__`` + last 16; drop one leading and one trailing ``_``.
    """
    s = F.translate(F.lower(col(label)), SLUG_DELETED_CHARS, "")
    s = F.translate(s, " \n", "__")
    s = F.replace(F.replace(s, F.lit("__"), F.lit("_")), F.lit("__"), F.lit("_"))
    s = F.when(F.length(s) > 35,
               F.concat(F.substring(s, 1, 16), F.lit("__"), F.substring(s, -16, 16))
               ).otherwise(s)
    s = F.regexp_replace(s, r"^_", "")
    return F.regexp_replace(s, r"_$", "")


def camera_id(imagename) -> Column:
    """First six characters of the third ``_``-separated piece of an image name.

    ``Apr_17_KN0031b_1.jpg`` gives ``KN0031``; NULL with fewer than three pieces.
    """
    parts = F.split(col(imagename), "_", -1)
    return F.when(F.size(parts) >= 3, F.substring(F.get(parts, 2), 1, 6))


def pseudonym(user_name="user_name", bits: int = 224, salt: str | None = None) -> Column:
    """Published pseudonym: hex SHA-2 of the name's first 39 UTF-8 bytes.

    Anonymous names (already hashed addresses) pass unchanged. The unsalted
    digest of a short name can be guessed by brute force; pass ``salt`` to
    publish pseudonyms that cannot be reversed that way.
    """
    name = col(user_name)
    raw = F.substring(F.encode(name, "UTF-8"), 1, 39)
    if salt:
        raw = F.concat(F.encode(F.lit(salt), "UTF-8"), raw)
    return F.when(name.startswith(ANONYMOUS_PREFIX), name).otherwise(F.sha2(raw, bits))


# --- count bins ------------------------------------------------------------------------

# Animal-count bins in their natural order: 1..10, then the ranges 11-50 and 51+.
COUNT_BINS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11-50", "51+"]


def bin_rank(label) -> Column:
    """Position 1..12 of a count bin label; NULL for anything else."""
    expr = F.lit(None).cast("int")
    for i, b in reversed(list(enumerate(COUNT_BINS, start=1))):
        expr = F.when(col(label) == b, F.lit(i)).otherwise(expr)
    return expr


def rank_bin(rank) -> Column:
    """Inverse of ``bin_rank``."""
    return F.get(F.array(*[F.lit(b) for b in COUNT_BINS]), col(rank) - 1)


def bin_of_total(total) -> Column:
    """Bin of a summed count: the number up to 10, ``11-50`` up to 50, ``51+`` above."""
    t = col(total)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
             .when(t <= 10, t.cast("string"))
             .when(t <= 50, F.lit("11-50"))
             .otherwise(F.lit("51+")))
