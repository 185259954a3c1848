"""A web archive that stores every distinct payload once.

The archive is two Parquet tables. ``payloads`` holds each payload under its SHA-256, ``headers``
the exact header text of every WARC record with the address of its payload. A record is rebuilt by
joining the two, and a payload that no longer has the digest it is stored under stops the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.groups import join_groups
from creditlake.llm.scratch import stored

LINE = "\r\n"
#: Payloads below this many bytes are cheaper to repeat than to refer to.
LEAST = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK" + LINE + "Content-Type: text/html; charset=utf-8" + LINE + "Content-Length: "


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def _page(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, written_at: str, least: int = LEAST, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Archive one WARC record per row of ``pages`` in the new folder ``folder``.

    Of the rows with equal payloads of at least ``least`` bytes, the one with the largest key is
    written as response and the others as revisits of it; several rows with that key are all
    responses, and a null key counts as smallest. A null body is an empty payload. White space in an
    address is percent-encoded, since it would end the header line. ``written_at`` is the WARC date.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    distinct = rows.groupBy("address").agg(F.first("payload").alias("payload"), F.max("page").alias("newest"), F.count("*").alias("records"))
    distinct.withColumns({"n_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")}).write.parquet(f"{folder}/payloads")

    facts = pages.sparkSession.read.parquet(f"{folder}/payloads").drop("payload")
    records = join_groups(rows.drop("payload"), facts, "address", "records")
    revisit = (F.col("n_bytes") >= least) & ~F.col("page").eqNullSafe(F.col("newest"))
    http = F.concat(F.lit(HTTP), F.col("n_bytes").cast("string"), F.lit(LINE + LINE))
    header = F.concat(
        F.lit("WARC/1.1" + LINE),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page(F.col("page"))),
        _field("WARC-Date", F.lit(written_at)),
        _field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _page(F.col("newest")))),
        _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
        F.lit(LINE),
        http,
    )
    records.select("page", header.alias("header"), "address").write.parquet(f"{folder}/headers")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``address, payload, records``: every stored payload, checked against its digest."""
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")
    checked = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged)
    return spark.read.parquet(f"{folder}/payloads").select("address", checked.alias("payload"), "records")


def records(spark: SparkSession, folder: str) -> DataFrame:
    """``page, header, payload`` of every record; a revisit has the payload that it refers to."""
    return join_groups(spark.read.parquet(f"{folder}/headers"), payloads(spark, folder), "address", "records").select("page", "header", "payload")


def write_warc_files(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive as WARC files in the new folder ``target``, revisits without their payload."""
    body = F.when(F.col("header").contains("WARC-Type: revisit"), F.lit("")).otherwise(F.col("payload").cast("string"))
    # A record ends with two line breaks.
    records(spark, folder).select(F.concat("header", body)).write.option("lineSep", LINE + LINE).text(target)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every archived record.

    Type and reference come from the record's header, size and SHA-1 from the stored payload.
    """
    contents = payloads(spark, folder).select("address", "records", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    found = join_groups(spark.read.parquet(f"{folder}/headers"), stored(contents, "payload-digests"), "address", "records")
    refers_to = F.regexp_extract("header", r"\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long")
    return found.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", F.regexp_extract("header", r"\nWARC-Type: (\w+)", 1).alias("record_type"), refers_to.alias("refers_to"))
