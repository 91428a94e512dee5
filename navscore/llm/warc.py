"""A web archive that stores every payload once.

WARC records repeat the same payload for each page that serves it.  Here a payload
is stored once, under its SHA-256, and the exact head of every record, from
``WARC/1.1`` to the blank line before the payload, is kept in a table of its own.
Reading joins the two, checks each payload against its digest and gives the
original records back, byte for byte::

    <folder>/payloads/   digest, shelves, payload    one row per different payload
    <folder>/records/    page_id, digest, shelf, head    one row per record

A payload that very many records share is read as several ``shelves``, so that no
task has to join all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navscore.functions.guards import fail
from navscore.sources.tables import saved

BREAK = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHELF_RECORDS = 10_000  # records that read a payload from the same shelf
HOT_SHARE = 1000  # a group is hot beyond one in this many rows, so there are fewer hot groups


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as WARC writes it."""
    digits = F.sha1(data)
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """The URN of a page's record; its last 16 digits are the page's id."""
    digits = F.lpad(F.hex(page_id), 16, "0")
    return F.concat(F.lit("<urn:uuid:70616765-0000-8000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">"))


def record_head(date: str) -> Column:
    """All of a record that comes before its payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), "size", F.lit(BREAK * 2))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    # Control characters would end a field.
    url = F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.coalesce("page_id", F.lit(0)))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    # Fields that do not apply are null, and skipped.
    return F.concat(F.concat_ws(BREAK, *fields), F.lit(BREAK * 2), http)


def with_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of their group; ``n`` counts the group's rows.

    Hot groups are fewer than ``HOT_SHARE`` and sent to every task; no other group
    has enough rows to matter to the task that joins it.
    """
    hot = F.col("n") * HOT_SHARE > rows.count()
    few = F.broadcast(groups.where(hot))
    others = rows.join(few.select(key), key, "left_anti").join(groups.where(~hot), key)
    return rows.join(few, key).unionByName(others)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shared_bytes: int = 0) -> None:
    """Archive every page (``page_id, url, html``) as a WARC record in the new ``folder``.

    Of records with equal payloads of at least ``shared_bytes`` bytes, the one with
    the largest ``page_id`` is the response and the others revisit it; all records of
    smaller payloads are responses.  Null html is an empty payload, a null url has no
    field, a row without id is a response, and so is every copy of a response's row.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    rows = pages.select("page_id", "url", digest, base32_sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    rows = saved(rows, "warc-rows")
    same = F.min(F.struct("sha1", "size")) == F.max(F.struct("sha1", "size"))
    groups = rows.groupBy("digest").agg(
        F.when(same, F.max("page_id")).otherwise(fail("different payloads have the digest", F.first("digest"))).alias("newest"),
        F.count("*").alias("n"),
    )
    revisits = (F.col("size") >= shared_bytes) & (F.col("page_id") < F.col("newest"))
    records = with_group(rows, saved(groups, "warc-groups"), "digest").withColumn("refers_to", F.when(revisits, F.col("newest")))
    shelf = F.pmod(F.xxhash64("page_id", "url"), _shelves())
    records.select("page_id", "digest", shelf.alias("shelf"), record_head(date).alias("head")).write.parquet(f"{folder}/records")
    payloads = pages.select(digest, payload.alias("payload")).groupBy("digest").agg(F.first("payload").alias("payload"), F.count("*").alias("n"))
    payloads.select("digest", _shelves().alias("shelves"), "payload").write.parquet(f"{folder}/payloads")


def _shelves() -> Column:
    return F.expr(f"n div {SHELF_RECORDS} + 1")


def _field(name: str) -> Column:
    """A field of a record's head, or null."""
    return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, rebuilt and checked.

    ``page_id, record_type, refers_to, payload_bytes, payload_digest, payload,
    record``: the payload is the full one also for revisits, whose ``record`` leaves
    it out.  A payload that does not match its digest fails the job.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(fail("damaged payload", F.col("digest")))
    payloads = stored.select(
        "digest",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shelves") - 1)).alias("shelf"),
        F.octet_length(intact).cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "payload",
    )
    response = F.col("record_type") == "response"
    record = F.concat(F.col("head").cast("binary"), F.when(response, F.col("payload")).otherwise(F.lit(b"")), F.lit(BREAK * 2).cast("binary"))
    refers_to = F.conv(F.regexp_replace(F.right(_field("WARC-Refers-To"), F.lit(18)), "[->]", ""), 16, -10).cast("bigint")
    return (
        spark.read.parquet(f"{folder}/records")
        .join(payloads, ["digest", "shelf"])
        .select("page_id", _field("WARC-Type").alias("record_type"), refers_to.alias("refers_to"), "payload_bytes", "payload_digest", "payload", "head")
        .withColumn("record", record)
        .drop("head")
    )
