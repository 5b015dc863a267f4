"""Content-addressed archive of web pages as WARC records.

An archive is a folder with two Parquet tables. `payloads` holds the bytes of every distinct payload once,
under their SHA-256; `headers` holds the exact WARC header block of every record with the digest it refers
to. A join of both gives every record back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.session import scratch_dir
from flowforge.sources.tables import read_table

MIN_REVISIT_BYTES = 100
CRLF = "\r\n"
DEFAULT_DATE = "2026-01-01T00:00:00Z"


def _payload(html: str) -> Column:
    return F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, warc_date: str = DEFAULT_DATE,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive every row of pages (page_id, url, html) into a new folder; other columns are ignored.

    Of the rows with one payload of at least min_revisit_bytes, those with the smallest page_id become
    response records and the others revisit records that point to it. Shorter payloads are always responses.
    A null html is an empty payload, a null url leaves out its header line, and rows with a null page_id
    are archived under the id `none` and never referred to while another row has the payload.
    """
    rows = pages.select("page_id", "url", _payload("html").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))

    owners = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_page")
    length = F.col("n_bytes")
    revisit = (length >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(warc_date)),
        _field("WARC-Target-URI", target),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_page")))),
        F.lit("Content-Type: text/html; charset=utf-8" + CRLF),
        _field("Content-Length", length.cast("string")),
        F.lit(CRLF))
    # the payload's length is taken before the join, so that its bytes are not shuffled again
    (rows.select("page_id", "digest", "url", F.octet_length("payload").cast("bigint").alias("n_bytes"))
     .join(owners, "digest")
     .select("page_id", "digest", F.encode(header, "UTF-8").alias("header"))
     .write.parquet(f"{folder}/headers"))


def header_field(header: str, name: str) -> Column:
    """Value of a field in a header block, null where the block lacks it."""
    found = F.regexp_extract(F.decode(F.col(header), "UTF-8"), rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads with their digest and length; a payload that does not match its digest fails the read."""
    wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    return (spark.read.parquet(f"{folder}/payloads")
            .withColumn("payload_bytes", F.when(F.sha2("payload", 256) == F.col("digest"),
                                                F.octet_length("payload").cast("bigint")).otherwise(wrong))
            .select("digest", "payload", "payload_bytes"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: page_id, header, payload, payload_bytes, digest, record_type, refers_to.

    The record's bytes are header, payload and two line ends (see record_bytes). Select only the columns
    needed: without payload, a payload shared by many records is not copied to each of them.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    refers = F.regexp_extract(header_field("header", "WARC-Refers-To"), "<urn:page:(.*)>", 1)
    return (headers.join(read_payloads(spark, folder), "digest")
            .select("page_id", "header", "payload", "payload_bytes",
                    F.regexp_replace(header_field("header", "WARC-Payload-Digest"), "^sha256:", "").alias("digest"),
                    header_field("header", "WARC-Type").alias("record_type"),
                    refers.try_cast("bigint").alias("refers_to")))


def record_bytes() -> Column:
    """The whole WARC record of a row of read_records."""
    return F.concat(F.col("header"), F.col("payload"), F.encode(F.lit(CRLF * 2), "UTF-8"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages table, read the archive back and report each page's record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    folder = scratch_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_records(spark, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), owned AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_page FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id IS DISTINCT FROM first_page THEN first_page END AS refers_to
FROM owned
"""
