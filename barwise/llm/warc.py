"""A content-addressed web archive: payloads stored once by digest, exact record headers beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: The digits in which Spark writes numbers of base 32.
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: 20 bits at a time, from 5 hex digits to 4 others."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def write_archive(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z", least: int = 0) -> None:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new archive in `folder`.

    The payload is the html in UTF-8; a null html is an empty one. Of records with equal payloads of at
    least `least` bytes, the one with the smallest page_id is a response, and the others are revisits that
    refer to it. Rows without a page_id are always responses. Of repeated rows, one counts as the first.
    `<folder>/payloads` holds each payload once under its SHA-256, `<folder>/headers` the header of every
    record and its payload's digest. Other columns are ignored.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    held = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    held.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    # Repeated rows are counted first, then numbered, so a payload that very many rows share stays in small pieces.
    facts = held.select("digest", "page_id", "url", F.length("payload").alias("size"), sha1_base32(F.col("payload")).alias("sha1"))
    counted = facts.groupBy(*facts.columns).count()
    owner = counted.where("page_id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("page_id", F.coalesce("url", F.lit("")).alias("url"))).alias("owner"))
    records = counted.join(owner, "digest", "left").select("*", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
    same = (F.col("page_id") == F.col("owner.page_id")) & (F.coalesce("url", F.lit("")) == F.col("owner.url")) & (F.col("copy") == 1)
    revisit = F.col("page_id").isNotNull() & (F.col("size") >= least) & ~same

    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    # A line end inside a URL would start a new header line.
    target = F.coalesce(F.regexp_replace("url", r"[\r\n]", "%0A"), F.lit("urn:page:unknown"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")), F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), urn(F.col("owner.page_id")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n"), http,
    )
    records.select("digest", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: header, payload, digest, payload_bytes, payload_digest.

    Each stored payload is checked once against its SHA-256; a damaged one stops the job. A revisit comes
    with the payload of the record that it refers to.
    """
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    checked = stored.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(damaged).alias("digest"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    return spark.read.schema("digest string, header binary").parquet(f"{folder}/headers").join(checked, "digest")


def header_field(name: str) -> Column:
    """The value of a WARC header field, or null."""
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def original_records(archive: DataFrame) -> DataFrame:
    """The bytes of each record as they stand in a WARC file: header, payload unless it is a revisit, two line ends."""
    payload = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.select(F.concat("header", payload, F.lit(b"\r\n\r\n")).alias("record"))
