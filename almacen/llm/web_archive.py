"""Content-addressed WARC archives: payload bytes once, exact record headers apart.

An archive folder holds two Parquet tables.  ``payloads`` has each distinct
payload once under its SHA-256 address; ``records`` has every record's header
text and the address of its payload.  Joining them gives back the original
records byte for byte, so a payload that many pages share costs its size once.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.sources import fs

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it."""
    letters = []
    for group in range(8):  # 5 hexadecimal digits make 4 letters
        value = F.conv(F.substring(F.sha1(payload), 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            letters.append(F.substring(F.lit(_BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*letters)


def page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    archived_at: datetime | None = None,
) -> DataFrame:
    """A WARC record per page: ``record_id``, ``header``, ``address``, ``payload_bytes`` and ``payload``.

    ``archived_at`` is the date of all records, now by default.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the smallest id is the response and the others revisit it.  A null
    html is an empty payload, a null url an empty target, and line breaks in
    a url are percent-encoded.  A page without an id is never revisited.
    """
    moment = (archived_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    hashed = pages.select(
        F.col(id_column).alias("record_id"),
        F.coalesce(F.col(url_column), F.lit("")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("address"),
        sha1_base32(payload).alias("digest"),
    )
    # Grouping reads only digests and lengths; a common payload is one row per task.
    first = (
        hashed.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    identity = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), identity,
        F.lit(f"\r\nWARC-Date: {moment:%Y-%m-%dT%H:%M:%SZ}"),
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">\r\nContent-Length: 0"),
        )).otherwise(F.concat(F.lit("\r\nContent-Length: "), F.col("payload_bytes").cast("string"))),
        F.lit("\r\n\r\n"),
    )
    return hashed.join(first, "address", "left").select("record_id", header.alias("header"), "address", "payload_bytes", "payload")


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records to a new archive in ``folder``; each distinct payload is stored once."""
    # Without the payload column, only lengths and digests pass through the joins behind the headers.
    records.select("record_id", "header", "address", "payload_bytes").write.parquet(fs.join(folder, "records"))
    # Equal addresses mean equal bytes, so any copy will do; partial aggregation drops most before the shuffle.
    records.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(fs.join(folder, "payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: ``record_id``, ``header``, ``payload``, ``block`` and the header's fields.

    A revisit has an empty block, and ``payload`` is that of the record it
    refers to.  A payload that no longer has its address as digest fails the read.
    """
    records = spark.read.parquet(fs.join(folder, "records"))
    payloads = spark.read.parquet(fs.join(folder, "payloads"))
    sound = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    )
    checked = payloads.select("address", sound.alias("payload"))
    kind = F.regexp_extract("header", r"WARC-Type: (\w+)", 1)
    refers_to = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(.*?)>", 1)
    return records.join(checked, "address").select(
        "record_id",
        "header",
        "payload",
        F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")).alias("block"),
        kind.alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha1:(\w+)", 1).alias("payload_digest"),
        F.when(refers_to != "", refers_to).alias("refers_to"),
    )
