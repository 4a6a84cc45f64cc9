"""Repeat-classification handling: keep the first row per key, list and count the rest.

"First" is deterministic: lowest ``classification_id``, then earliest
``created_at``, then smallest annotations and metadata text. Few keys repeat, so
the texts of most rows never enter a shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traptally.functions import columns as C
from traptally.operators import scope as S
from traptally.session import materialize

FIRST_ORDER = ["classification_id", "created_at", "annotations", "metadata"]
# Remaining columns break ties between rows equal in FIRST_ORDER (re-exported
# copies that differ elsewhere), so the kept row never depends on row order.
TIE_ORDER = ["user_id", "user_ip", "subject_data", "subject_ids", "user_name", "workflow_id",
             "workflow_name", "workflow_version", "gold_standard", "expert"]
# The project-report key: one row per volunteer, subject and workflow version.
VERSION_KEY = ["user_name", "__subject", "workflow_id", "workflow_version"]
# The SQL-chain key: one row per subject and volunteer, across all workflows.
PAIR_KEY = ["__subject", "user_name"]
# 8 MB: with a million repeated keys, 1 in 67 other rows is ranked for nothing.
SIEVE_BITS = 1 << 26


def _may_repeat(rows: DataFrame, key, wanted: Column) -> DataFrame:
    """Add ``__maybe``: true for every row of a key that occurs more than once, and for few others.

    Keys are known by a hash. The hashes of repeated keys set bits in a bitmap, which
    takes ``SIEVE_BITS`` bits at most however many they are, so every task can have it.
    A row of another key is marked only if its hash shares a bit.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(SIEVE_BITS))
    counts = (rows.groupBy(F.xxhash64(*key).alias("__hash"))
                  .agg(F.count(F.lit(1)).alias("__n"), F.bool_or(wanted).alias("__wanted"))
                  .filter((F.col("__n") > 1) & F.col("__wanted"))
                  .select(F.pmod("__hash", F.lit(SIEVE_BITS)).alias("__place")))
    sieve = (counts.groupBy(F.bitmap_bucket_number("__place").alias("__bucket"))
                   .agg(F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return (rows.join(F.broadcast(sieve), F.bitmap_bucket_number(place) == F.col("__bucket"), "left")
                .withColumn("__maybe", F.coalesce(is_set, F.lit(False))).drop("__bucket", "__bits"))


def keep_first(cls: DataFrame, key=VERSION_KEY, wanted: Column | None = None) -> DataFrame:
    """One row per key: the first by ``FIRST_ORDER``. Columns unchanged.

    ``wanted`` picks the rows to return after all rows have been compared.
    Rows whose key occurs once pass as they are and never enter a shuffle. The few
    others are ranked with their texts, and each task passes on only its first row of a key.
    """
    cols = cls.columns
    wanted = F.lit(True) if wanted is None else wanted
    rows = _may_repeat(cls.withColumn("__subject", C.subject_id()), key, wanted)
    order = [c for c in FIRST_ORDER + TIE_ORDER if c in cols]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = rows.filter("__maybe").withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1)
    return rows.filter(~F.col("__maybe") & wanted).select(*cols).unionByName(ranked.filter(wanted).select(*cols))


def dedup_first_in_scope(cls: DataFrame, workflow_id: int | None = 4471,
                         major: int | None = 52) -> DataFrame:
    """Scope to a workflow and major version, keep live rows, then keep first per
    (volunteer, subject, workflow, version)."""
    return keep_first(S.live_only(S.scope_major(cls, workflow_id, major)), VERSION_KEY)


def dedup_then_scope(cls: DataFrame, workflow_id: int = 4471, version: str = "52.10") -> DataFrame:
    """Keep first per (subject, volunteer) over every workflow, then scope to one version.

    A volunteer's earlier row in another workflow or version therefore
    suppresses the in-scope row.
    """
    return keep_first(cls, PAIR_KEY, _of_version(workflow_id, version))


def _of_version(workflow_id: int, version: str) -> Column:
    """True for rows of one workflow whose version reads exactly ``version``."""
    return (F.col("workflow_id") == workflow_id) & (F.col("workflow_version") == version)


def rank_within(df: DataFrame, key, order, out: str = "__rank") -> DataFrame:
    """``row_number`` within ``key`` by ``order``, without putting a key's rows in one task.

    Rows are range-partitioned on (key, order), so a key holding a large share
    of all rows spans many partitions, and written once with their partition's
    number. Each partition ranks its own slice; a small table of
    per-(partition, key) counts gives every slice the number of the key's rows
    in earlier partitions, which is added to the local rank. NULL keys count
    as equal.
    Equal rows get consecutive ranks in some order.
    """
    cols = [F.col(c).asc_nulls_first() for c in [*key, *order]]
    parted = materialize(df.repartitionByRange(*cols).withColumn("__p", F.spark_partition_id()), "ranked_rows")
    local = Window.partitionBy("__p", *key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    parted = parted.withColumn("__local", F.row_number().over(local))
    counts = parted.groupBy("__p", *key).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*key).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ["__p", *key]]
    joined = parted.alias("r").join(offsets.alias("o"), same).select("r.*", "o.__off")
    return joined.withColumn(out, (F.col("__off") + F.col("__local")).cast("int")).drop("__p", "__local", "__off")


def duplicate_surplus_rows(cls: DataFrame, workflow_id: int = 4471,
                           version: str = "52.10") -> DataFrame:
    """Rows that ``dedup_then_scope`` removes, with their rank (2, 3, ...) in the group.

    Every surplus row must be ranked, so the skew-safe ``rank_within`` is used
    instead of one window per (subject, volunteer) group.
    """
    order = [c for c in FIRST_ORDER + TIE_ORDER if c in cls.columns]
    ranked = rank_within(cls.withColumn("__subject", C.subject_id()), PAIR_KEY, order).filter(F.col("__rank") > 1)
    return (ranked.filter(_of_version(workflow_id, version))
            .select("classification_id", "user_name", F.col("__subject").alias("subject_id"),
                    "workflow_id", "workflow_version", "created_at",
                    F.col("__rank").alias("dup_rank")))


def duplicate_groups(rows: DataFrame) -> DataFrame:
    """Every member of each repeated (volunteer, subject, workflow, version) key, tagged.

    Key sizes come from an aggregate (combined map-side) joined back, rather
    than a window, so adaptive execution can split a very large key across
    tasks when joining.
    """
    keyed = rows.withColumn("__subject", C.subject_id()).alias("k")
    sizes = (keyed.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("group_size"))
                  .filter(F.col("group_size") > 1).alias("s"))
    on = [F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")) for c in VERSION_KEY]
    tagged = keyed.join(sizes, on).select("k.*", "s.group_size")
    tag = F.concat(F.col("user_name"), F.lit("_"), F.col("__subject").cast("string"), F.lit("_"),
                   F.col("workflow_id").cast("string"), F.lit("v"), F.col("workflow_version"))
    return tagged.select("classification_id", "user_name", F.col("__subject").alias("subject_id"),
                         "workflow_id", "workflow_version", "created_at",
                         tag.alias("group_tag"), "group_size")


def duplicate_stats(rows: DataFrame) -> DataFrame:
    """One row: surplus rows, their percentage, repeated keys, rows carrying them.

    Two-level aggregate: per key counts (map-side combined), then one global
    reduction over the key counts.
    """
    per_key = rows.withColumn("__subject", C.subject_id()).groupBy(*VERSION_KEY).count()
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("n_surplus"),
        F.count_if(F.col("count") > 1).alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint")
         .alias("n_rows_in_repeated_keys"),
    ).select(
        "n_rows", "n_surplus",
        F.try_divide(F.col("n_surplus") * F.lit(100.0), F.col("n_rows")).alias("pct_surplus"),
        "n_repeated_keys", "n_rows_in_repeated_keys")


def repeated_pairs(cls: DataFrame) -> DataFrame:
    """(subject, volunteer, count) for every pair classified more than once."""
    return (cls.groupBy(C.subject_id().alias("subject_id"), "user_name")
               .agg(F.count(F.lit(1)).alias("n_classifications"))
               .filter(F.col("n_classifications") > 1))
