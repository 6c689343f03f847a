"""A content-addressed web archive: WARC record headers and payloads kept apart.

Pages repeat.  The archive stores each payload once, under its SHA-256, and the
exact header of every record in a table of its own.  A join gives the original
records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwise.llm.common import checkpointed, read_table
from partwise.session import scratch_path

#: Payloads of fewer bytes are repeated in full: a reference would save nothing.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC header of a record, up to and with the empty line that ends it."""
    revisit = F.col("type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat(
        F.concat_ws(
            "\r\n",
            F.lit("WARC/1.1"),
            line("WARC-Type", F.col("type")),
            line("WARC-Record-ID", _record_id(F.col("page"))),
            line("WARC-Date", F.lit(date)),
            line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
            F.when(revisit, line("WARC-Refers-To", _record_id(F.col("first_page")))),
            F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
            line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        ),
        F.lit("\r\n\r\n"),
    )


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per page below ``path``, which must not exist yet.

    ``path/payloads`` holds each distinct payload once, ``path/records`` the
    header of each record and the digest of its payload.  Among pages with
    equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the
    largest id is a response and the others revisit it; rows that repeat this
    id are all responses.  Smaller payloads are always responses.  A null
    payload is an empty one, a null URL is left out of the header, and pages
    without an id are never the one referred to unless no copy has an id.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    content = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    content = content.withColumns(
        {"digest": F.unhex(F.sha2("payload", 256)), "bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")}
    )
    content.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records = checkpointed(content.select("page", "url", "digest", "bytes", "sha1"))
    firsts = (
        records.where(F.col("bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page").alias("first_page"), F.max("bytes").alias("bytes"))
    )
    # The length is a second key, so that both sides are shuffled for the join
    # and adaptive execution can split a payload that very many pages share.
    typed = records.join(firsts, ["digest", "bytes"], "left").withColumn(
        "type", F.when(F.col("page").eqNullSafe(F.col("first_page")) | (F.col("bytes") < LEAST_REVISIT_BYTES), "response").otherwise("revisit")
    )
    typed.select("page", "digest", _header(date).alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, each with its full payload.

    Returns ``page``, ``header``, ``payload``, ``payload_bytes`` and
    ``payload_sha1``.  Length and SHA-1 are taken from the stored bytes, and
    bytes that no longer match the digest they are stored under raise an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = payloads.select(
        F.when(sound, F.col("digest")).otherwise(F.raise_error(F.lit("a payload doesn't match its digest"))).alias("digest"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_sha1"),
    )
    return spark.read.parquet(f"{path}/records").join(checked, "digest").drop("digest")


def record_bytes() -> Column:
    """The original WARC record of a row of ``read_archive``; a revisit has no body."""
    body = F.when(F.col("header").contains("WARC-Type: revisit"), F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))


def describe_records(records: DataFrame) -> DataFrame:
    """Type, reference, length and SHA-1 of each record of ``read_archive``, taken from the rebuilt record.

    A revisit has no body; its length and SHA-1 are those of the payload it refers to.
    """
    size = F.octet_length("header")
    rebuilt = records.select("page", "payload", size.alias("size"), record_bytes().alias("record"))
    header = F.decode(F.substring("record", F.lit(1), F.col("size")), "UTF-8")
    body = F.substring("record", F.col("size") + 1, F.octet_length("record") - F.col("size") - 4)
    kind = F.regexp_extract(header, r"\r\nWARC-Type: (\w+)", 1)
    refers_to = F.regexp_extract(header, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1)
    content = F.when(kind == "revisit", F.col("payload")).otherwise(body)
    return rebuilt.select(
        F.col("page").alias("page_id"),
        F.octet_length(content).cast("long").alias("payload_bytes"),
        F.sha1(content).alias("payload_digest"),
        kind.alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive and describe the records rebuilt from it."""
    path = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    return describe_records(read_archive(spark, path))
