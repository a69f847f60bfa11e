"""Content-addressed web archive: each payload stored once, record headers kept apart.

An archive is two tables. ``payloads`` holds every distinct payload under its SHA-256 digest,
``headers`` the exact WARC/1.1 header block of every record with the digest of its payload.
The original records come back by joining the two. Records with the same payload of at least
``min_revisit`` bytes are one response (that of the largest page id) and revisits of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import stored, table

#: Payloads below this size are cheaper to repeat than to refer to.
MIN_REVISIT = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """``headers``: header (binary), digest. ``payloads``: digest, payload (binary)."""

    headers: DataFrame
    payloads: DataFrame


def _header(captured_at: str) -> Column:
    """The header block of a record as text, ended by an empty line."""
    uri = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    revisit = F.col("record_type") == "revisit"

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(">"))

    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", page("page_id")), field("WARC-Date", F.lit(captured_at)),
        field("WARC-Target-URI", uri), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(PROFILE)), field("WARC-Refers-To", page("keeper")))).otherwise(""),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")), F.lit("\r\n"))


def write_archive(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit: int = MIN_REVISIT) -> Archive:
    """Archive one record per row of ``pages`` (page_id, url, html).

    A null html is an empty payload, a null url an empty target. Rows that repeat the largest
    page id of their payload are all responses. Line ends in a url are percent-encoded.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digests = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"),
                          F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    keepers = digests.groupBy("digest").agg(F.max("page_id").alias("keeper"))
    revisit = (F.col("payload_bytes") >= min_revisit) & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    headers = (digests.join(keepers, "digest")
               .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
               .select(F.encode(_header(captured_at), "UTF-8").alias("header"), "digest"))
    payloads = (rows.groupBy(F.sha2("payload", 256).alias("digest"))
                .agg(F.first("payload").alias("payload")))
    return Archive(stored(headers), stored(payloads))


def read_records(archive: Archive) -> DataFrame:
    """The records of an archive: header fields, full payload and the exact record bytes.

    The payload of a revisit is that of the response it refers to. A payload whose bytes don't
    give the digest it is stored under fails the job.
    """
    checked = archive.payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                      .otherwise(F.raise_error(F.lit("payload does not match its digest"))).alias("payload"))
    text = F.decode("header", "UTF-8")

    def field(name: str) -> Column:
        return F.regexp_extract(text, f"\r\n{name}: ([^\r]*)\r\n", 1)

    def page(name: str) -> Column:
        return F.regexp_extract(field(name), "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")

    ends = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    body = F.when(field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.headers.join(checked, "digest").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        "payload", F.concat("header", body, ends).alias("record"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record's type and payload."""
    records = read_records(write_archive(table(spark, source_dir, "pages")))
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to", "url",
        F.octet_length("record").cast("long").alias("record_bytes"))
