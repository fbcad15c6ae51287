"""Deduplicated web archives with revisit records.

Pages become WARC 1.1 records. Only the headers (page and payload digest) are grouped to find
equal payloads: one page of each group stays the response, and the others become revisit
records that refer to it and carry no payload of their own. Spark's text writer ends every
record with the two line breaks that the format asks for, so archives are written, committed
and retried like any other table, on any storage that Spark can write to.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcast.llm.common import share_code

END = "\r\n\r\n"
RECORD_ID = "urn:x-page:"


def headers(pages: DataFrame) -> DataFrame:
    """(page_id, digest, size) of every payload: the page's HTML in UTF-8, empty if null."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))


def originals(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(digest, original) for payloads that several pages share: the largest page_id.

    Counts are combined before the shuffle, so a payload of very many pages costs one row
    per task.
    """
    groups = headers.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    return groups.where("n > 1").select("digest", "original")


def records(pages: DataFrame, least_bytes: int = 1000, written: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One column ``value``: a whole WARC record per page, without the two closing line breaks."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", digest)
    # A hash join keeps the payloads out of a sort; its table holds only shared digests.
    df = full.join(originals(headers(pages), least_bytes).hint("shuffle_hash"), "digest", "left")
    revisit = F.col("page_id") != F.col("original")
    revisit = F.coalesce(revisit, F.lit(False))
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    identity = lambda page: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    kind = F.when(revisit, "revisit").otherwise("response")
    profile = F.when(revisit, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        line("WARC-Refers-To", identity(F.col("original"))))).otherwise("")
    body = F.when(revisit, "").otherwise(F.col("html"))
    return df.select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", identity(F.col("page_id"))),
        line("WARC-Date", F.lit(written)), line("WARC-Target-URI", url), profile,
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(END), http, body).alias("value"))


def write(pages: DataFrame, path: str, least_bytes: int = 1000, file_bytes: int = 32 << 20) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives of about ``file_bytes`` each.

    Null payloads and urls are written as empty. Pages without an id are responses; so are
    repeated rows of the original page.
    """
    average = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    (records(pages, least_bytes).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(file_bytes / (average + 500)))).text(path))


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an unpacked archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if version != "WARC/1.1":
            raise ValueError(f"no record begins at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start, size = end + 4, int(fields["Content-Length"])
        yield fields, archive[start : start + size]
        at = start + size + 4


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The digest and size of responses are those of the payload as read, and must agree with
    the headers; revisits have them from their headers alone.
    """
    share_code(spark)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda text: int(text) if (text := text.strip("<>").removeprefix(RECORD_ID)) else None
        for batch in batches:
            for content in batch["content"]:
                out = []
                for fields, block in parse(gzip.decompress(content)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    out.append((number(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To", ""))))
                frame = pd.DataFrame(out, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(rows, schema)
