"""A content-addressed archive of web pages in WARC records.

Payload bytes are stored once, under their SHA-256 digest, in ``payloads``.
The exact header block of every record is stored in ``records``, with the
digest that it refers to.  Reading the archive back joins the two, verifies
each payload against its digest, and gives the original records: header block,
payload and closing line breaks.  The first page with a payload is a
``response``; later ones are ``revisit`` records that name it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import output_dir

BREAK = "\r\n"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages don't say when they were fetched; a fixed date keeps reruns equal.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base 32: four digits for each 20 bits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), SPARK_DIGITS, BASE32_DIGITS)


def header_lines(fields: list[tuple[str, Column]]) -> Column:
    """A WARC header block; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{BREAK}"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit(BREAK))


def header_field(header: Column, name: str) -> Column:
    """A field's value in a header block, null if it has none."""
    # Only line feeds end lines here; urls may hold other characters that count as line ends elsewhere.
    value = F.regexp_extract(header, f"(?dm)^{name}: ([^\\r\\n]*)", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = 0, date: str = UNKNOWN_DATE) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into a new folder ``path``.

    The payload is the html in UTF-8, empty if null.  Of equal payloads with at
    least ``smallest_revisit`` bytes, the row with the smallest page_id is the
    response.  Rows that share that page_id are responses too; rows without a
    page_id count as later than all others, and where no row has one, all are
    responses.  Line breaks in a url are written as %0D and %0A.  A page
    without a url has its record's name for one.  ``date`` is when the pages
    were fetched.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # One shuffle brings the copies of a payload together; copies within a task are combined before it.
    stored = rows.groupBy("digest").agg(F.first("payload").alias("payload"))
    stored.write.parquet(f"{path}/payloads")

    heads = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("length"),
                        base32_sha1(F.col("payload")).alias("sha1"))
    first = heads.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    heads = heads.join(first, "digest")
    revisit = (F.col("length") >= smallest_revisit) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("unnumbered:"), F.col("sha1"))))
    header = header_lines([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<"), name, F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.coalesce(url, name)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.col("length").cast("string")),
    ])
    heads.select("page_id", header.alias("header"), "digest").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: page_id, header and payload; a damaged payload ends the job."""
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.lower(F.hex("digest"))
    checked = payloads.select("digest", F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("Damaged payload "), F.hex("digest"))).cast("binary")).alias("payload"))
    return spark.read.parquet(f"{path}/records").join(checked, "digest").select("page_id", "header", "payload")


def record_bytes(header: Column, payload: Column) -> Column:
    """A whole record as it stands in a WARC file."""
    return F.concat(header.cast("binary"), payload, F.lit(BREAK * 2).cast("binary"))


def archived_pages(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Archive ``pages`` in a folder of this run, read it back, and describe each record.

    page_id, payload_bytes, payload_digest, record_type and refers_to come from
    the records that were read.
    """
    spark = pages.sparkSession
    path = output_dir(spark, "archives", uuid.uuid4().hex)
    write_archive(pages, path, smallest_revisit)
    header = F.col("header")
    refers_to = F.regexp_extract(F.coalesce(header_field(header, "WARC-Refers-To"), F.lit("")), r"^<urn:page:(-?\d+)>$", 1)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("bigint").alias("refers_to"))
