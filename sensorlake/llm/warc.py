"""A web archive that stores each payload once.

Pages become WARC records. Of records with equal payloads one holds the bytes;
the others are ``revisit`` records that name it and the payload's digest. Read
back, an archive is two tables: exact record headers, and payload bytes keyed
by their verified SHA-256. A join of the two gives the original records.

Archives are written by Spark's text writer and read by its binary reader, so
they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read, staged
from sensorlake.session import new_work_dir

SHARED_FROM = 1000  # payloads of fewer bytes are cheaper to repeat than to refer to
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = ("record_id string, record_type string, refers_to string, payload_sha1 string, payload_sha256 string, "
           "header string, payload binary")


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``header`` and ``body`` of one WARC record per page.

    A null html is an empty payload. Of equal payloads of ``SHARED_FROM`` bytes or
    more the page with the largest id keeps the bytes; repeated rows of that page
    all do. Control characters in urls are percent-encoded, so a url can't
    break a header; a null url is left out.
    """
    digests = pages.select("page_id", F.coalesce("html", F.lit("")).alias("body")).select(
        "page_id", F.sha2("body", 256).alias("sha256"), F.octet_length("body").alias("n"))
    # Written first, so that Spark knows their size: while few payloads are shared, no page is shuffled.
    keepers = staged(digests.filter(F.col("n") >= SHARED_FROM).groupBy("sha256")
                     .agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).filter("copies > 1")
                     .select(F.col("sha256").alias("shared"), "keeper"), "shared-payloads")
    body = F.coalesce("html", F.lit(""))
    rows = (pages.select("page_id", "url", body.alias("body"), F.sha2(body, 256).alias("sha256"))
            .join(keepers, F.col("sha256") == F.col("shared"), "left")
            .withColumn("revisit", F.coalesce(F.col("keeper") != F.col("page_id"), F.lit(False))))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("body"))
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")), F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), url),
             F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("keeper"), F.lit(">"))),
             F.when(F.col("revisit"), F.lit(f"WARC-Profile: {PROFILE}")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("body")),
             F.concat(F.lit("WARC-Payload-SHA256: "), F.col("sha256")), F.lit("Content-Type: text/html; charset=utf-8"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return rows.select(F.concat_ws("\r\n", *lines).alias("header"), block.alias("body"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files; their number follows the size of the input splits."""
    text = F.concat(F.col("header"), F.lit("\r\n\r\n"), F.col("body"))
    records.select(text.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def _records(content: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one archive file; if ``payloads`` are asked for, their digests are checked."""
    import hashlib

    data, rest = bytearray(), content
    while rest:  # one gzip member for the file, or one for each record
        member = zlib.decompressobj(31)
        data += member.decompress(rest) + member.flush()
        rest = member.unused_data
    at, data = 0, bytes(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        header = data[at:end].decode()
        field = {k.lower(): v for k, v in re.findall(r"^([^\r\n:]+): ?([^\r\n]*)", header, re.M)}
        start = end + 4
        at = start + int(field["content-length"]) + 4
        sha1, sha256 = field["warc-payload-digest"].removeprefix("sha1:"), field["warc-payload-sha256"]
        payload = data[start:at - 4] if payloads and field["warc-type"] != "revisit" else None
        if payload is not None and (hashlib.sha256(payload).hexdigest(), hashlib.sha1(payload).hexdigest()) != (sha256, sha1):
            raise ValueError(f"payload of {field['warc-record-id']} doesn't match its digest")
        name = lambda key: field[key].removeprefix("<urn:page:").removesuffix(">") if key in field else None
        yield name("warc-record-id"), field["warc-type"], name("warc-refers-to"), sha1, sha256, header, payload


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of an archive folder, with payloads where the record holds them.

    A payload that doesn't match its digest raises ValueError. Without ``payloads``
    only headers are read, and the column is null.
    """
    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in HEADERS.split(", ")]
        for file in files:
            for content in file["content"]:
                rows, held = [], 0
                for row in _records(content, payloads):
                    rows.append(row)
                    held += len(row[-1] or b"") + len(row[-2])
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, HEADERS)


def payload_store(records: DataFrame) -> DataFrame:
    """Payload bytes, once for each digest."""
    return (records.filter(F.col("payload").isNotNull()).groupBy(F.col("payload_sha256").alias("sha256"))
            .agg(F.first("payload").alias("bytes")))


def reconstruct(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every record's header columns with its full payload, those of revisits too."""
    return headers.join(payloads, headers["payload_sha256"] == payloads["sha256"]).drop("sha256")


def store_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """An archive's record headers, and its payloads once for each digest, as two written tables."""
    headers = staged(read_archive(spark, path, payloads=False).drop("payload"), "warc-headers")
    return headers, staged(payload_store(read_archive(spark, path)), "warc-payloads", "zstd")


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page, read the archive back, rebuild each record and report it with its full payload's size and digest."""
    path = new_work_dir(spark, "warc")
    write_archive(page_records(read(spark, location, "pages")), path)
    return reconstruct(*store_archive(spark, path)).select(
        F.col("record_id").cast("long").alias("page_id"), F.octet_length("bytes").cast("long").alias("payload_bytes"),
        F.sha1("bytes").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
