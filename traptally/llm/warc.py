"""WARC archives written from a table of pages, and read back in parallel.

Writing: every row becomes a record that holds an HTTP response. Rows with equal
payloads are stored once; the others become revisit records that name the stored one.

Reading: a line that begins with ``WARC/1.`` may begin a record, or be part of a page
that shows an archive. A file is therefore cut at every such place, in whatever
splits Spark reads it. Each piece tells from its own header where the record after it
begins, and only pieces on the chain that starts at the first byte of the file are
records. The chain is followed by pointer jumping: each round doubles how far every
link reaches. Pieces that lead to the very next one are joined to a run first, so
only records with such a mark inside cost a round at all.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from traptally.session import materialize, scratch_path

LINE, GAP, MAGIC = "\r\n", "\r\n\r\n", "WARC/1."
# Hadoop's line reader can miss a separator that begins like its own inside, as GAP + MAGIC does, where two splits meet.
MARK = "\n" + MAGIC
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, as archives write it."""
    # ten hex digits are 40 bits, which are eight base32 digits
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def stored_copies(pages: DataFrame, spread: int = 64) -> DataFrame:
    """For each payload that occurs more than once, the largest ``key`` with it, as ``stored``.

    ``pages`` has ``key`` and ``digest``. A payload has up to ``spread`` rows, one for each
    ``part`` its keys fall into, so that joining a very common one uses many tasks.
    """
    parts = pages.groupBy("digest", _part(spread)).agg(F.count("*").alias("rows"), F.max("key").alias("stored"))
    whole = parts.groupBy("digest").agg(F.sum("rows").alias("rows"), F.max("stored").alias("stored"), F.collect_list("part").alias("part"))
    return whole.where("rows > 1").select("digest", "stored", F.explode("part").alias("part"))


def _part(spread: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(spread)).alias("part")


def _header(name: str, value: Column) -> Column:
    """One header line; none for a null value. Line breaks in a value are percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(LINE)), F.lit(""))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit_bytes: int = 0, records_per_file: int = 50_000, date: datetime | None = None) -> None:
    """Write one record per row of ``pages`` as WARC files below ``path``.

    Of rows with equal payloads of ``least_revisit_bytes`` or more, that with the largest
    key is stored and the others revisit it. A null payload is empty, a row without
    url is named by its key. Rows with equal keys and payloads are stored each; so
    are rows without a key, and nothing revisits them.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"), sha1_base32(body).alias("digest"))
    large = F.octet_length("body") >= least_revisit_bytes
    copies = materialize(stored_copies(rows.where(large).select("key", "digest")), "stored_copies")
    joined = rows.withColumn("part", _part(64)).join(copies, ["digest", "part"], "left")
    revisit = F.coalesce(large & (F.col("key") < F.col("stored")), F.lit(False))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(GAP))
    content = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("body")))
    name = F.concat(F.lit(URN), F.coalesce(F.col("key").cast("string"), F.lit("")))
    head = F.concat(
        F.lit(f"{MAGIC}1{LINE}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<"), name, F.lit(">"))),
        _header("WARC-Date", F.lit((date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Target-URI", F.coalesce("url", name)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{URN}"), F.col("stored").cast("string"), F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("content").cast("string")), F.lit(LINE))
    records = joined.withColumn("content", content).select(F.concat(head.cast("binary"), F.col("content")).cast("string").alias("record"))
    records.write.option("lineSep", GAP).option("maxRecordsPerFile", records_per_file).text(path)


def _head(record: Column) -> Column:
    return F.substring_index(record, GAP, 1)


def _field(head: Column, name: str) -> Column:
    """The value of a header line; null if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """All archives below ``path``, cut where a record may begin, written once.

    ``size`` is the length of a piece and ``needed`` the length of the record that its
    header announces, both in bytes and without the mark that precedes them.
    """
    read = spark.read.option("lineSep", MARK).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"))
    head = _head(F.concat("value", F.lit("\n")))  # the mark after a piece holds its last line break
    announced = _field(head, "Content-Length").try_cast("long") + F.octet_length(head) + len(GAP)
    found = read.select("*", F.octet_length("value").cast("long").alias("size"), announced.alias("needed"), F.startswith("value", F.lit(MAGIC)).alias("opens"))
    place = scratch_path(spark, "archive_pieces")
    found.write.option("compression", "zstd").parquet(place)  # whole pages, which compress well
    return spark.read.parquet(place)


def follow_chain(pieces: DataFrame) -> DataFrame:
    """Tell for each piece of an archive which record it belongs to.

    Returns ``piece``, its offset ``at``, and ``record`` with the offset ``at`` and the length
    ``needed`` of the last record that begins at or before it; null in files that are
    no archives. Pieces are ordered by file, so a task holds a few numbers for each
    piece of one file.
    """
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    before = F.sum(F.col("size") + len(MARK)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    placed = pieces.select("file", "block", "piece", "size", "needed", "opens", F.coalesce(before, F.lit(0)).alias("at"))
    # a run is named by its last piece, the first that does not lead to the very next one
    last = F.when(~(F.col("needed") + len(GAP) - 1).eqNullSafe(F.col("size")), F.col("at"))
    runs = materialize(placed.withColumn("run", F.first(last, ignorenulls=True).over(in_file.rowsBetween(0, Window.unboundedFollowing))), "archive_runs")

    ends = runs.where("at = run").select("file", "run", (F.col("at") + F.col("needed") + len(GAP + MAGIC)).alias("entry"))
    links = materialize(ends.join(runs.select("file", F.col("at").alias("entry"), F.col("run").alias("next")), ["file", "entry"]), "archive_links")
    reached = runs.where("at = 0 and opens").select("file", "run", F.col("at").alias("entry"))
    while not links.isEmpty():
        further = reached.select("file", "run").join(links, ["file", "run"]).select("file", F.col("next").alias("run"), "entry")
        reached = materialize(reached.unionByName(further), "archive_reached")
        beyond = links.select("file", F.col("run").alias("next"), F.col("next").alias("after"), "entry")
        links = materialize(links.drop("entry").join(beyond, ["file", "next"]).select("file", "run", F.col("after").alias("next"), "entry"), "archive_links")

    begins = F.when(F.col("at") >= F.col("entry"), F.struct("at", "needed"))
    return runs.join(reached, ["file", "run"], "left").select("piece", "at", F.last(begins, ignorenulls=True).over(in_file).alias("record"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files below ``path``, plain or compressed as a whole.

    Returns ``file``, ``record_type``, ``record_id``, ``target_uri``, ``payload_digest`` (without the
    name of the hash), ``refers_to``, ``http_length`` (what the HTTP header announces) and the
    ``payload``, which revisit records lack. An archive ends at a record that is cut
    short or without a length; files that do not begin with a record give no rows.
    """
    pieces = read_pieces(spark, path)
    chain = follow_chain(pieces.drop("value"))
    # few pieces are not a record by themselves: only these are moved
    # a record may end with the mark, which an empty piece follows
    inside = F.coalesce(F.col("at") - len(MARK) < F.col("record.at") + F.col("record.needed"), F.lit(False))
    others = materialize(chain.join(pieces.select("piece", "size"), "piece").where(
        ~inside | (F.col("at") != F.col("record.at")) | (F.col("record.needed") > F.col("size"))).withColumn("inside", inside), "archive_parts")
    whole = pieces.join(others.select("piece"), "piece", "left_anti").select("file", "needed", "value")
    parts = pieces.select("piece", "file", "value").join(others.where("inside"), "piece")
    joined = parts.groupBy("file", "record").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MARK).alias("value"))
    records = whole.unionByName(joined.select("file", F.col("record.needed").alias("needed"), "value")).where(F.octet_length("value") >= F.col("needed"))

    raw = F.substring(F.col("value").cast("binary"), F.lit(1), F.col("needed").cast("int"))
    split = records.select("file", _head(F.col("value")).alias("head"), raw.alias("raw")).select(
        "file", "head", F.substring("raw", F.octet_length("head") + len(GAP) + 1, F.octet_length("raw")).alias("content"))
    is_http = F.coalesce(_field(F.col("head"), "Content-Type").startswith("application/http"), F.lit(False))
    http = F.when(is_http, _head(F.col("content").cast("string")))
    skipped = F.coalesce(F.octet_length("http") + len(GAP), F.lit(0))
    return split.withColumn("http", http).select(
        "file", _field(F.col("head"), "WARC-Type").alias("record_type"), _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^[^:]*:", "").alias("payload_digest"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"), _field(F.col("http"), "Content-Length").try_cast("long").alias("http_length"),
        F.when(_field(F.col("head"), "WARC-Type") != "revisit", F.substring("content", skipped + 1, F.octet_length("content"))).alias("payload"))


def key_of(record_id: Column) -> Column:
    """The key that ``write_archives`` put into a record id."""
    return F.regexp_extract(record_id, f"^<{URN}(.*)>$", 1)
