"""WARC archives of web pages in which a repeated payload is stored once.

Page headers are shuffled by payload digest; the page with the smallest id
keeps the payload as a response record, and the others become revisit
records that refer to it.  Archives are written by Spark's text writer,
whose line separator is the end of a WARC record.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.functions.tasks import ship_by_value
from tallybook.sources.tables import ensure_checkpoint_dir

CRLF = "\r\n"
#: Pages in one archive file, which is read as a whole.
RECORDS_PER_FILE = 2_000
RECORD = "page_id long, record_id string, record_type string, refers_to_id string, payload_digest string, payload_bytes long"
HTTP_HEAD = "HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF + CRLF


def _record_id(page_id: Column) -> Column:
    name = F.md5(F.concat(F.lit("page "), page_id.cast("string")))
    return F.format_string("<urn:uuid:%s-%s-%s-%s-%s>", *[F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def write_archives(pages: DataFrame, path: str, min_payload_bytes: int = 0) -> None:
    """Writes one WARC record per page (``page_id, url, html``) as gzip files below ``path``.

    Payloads are the page's html in UTF-8; null is an empty payload.  Of
    equal payloads of at least ``min_payload_bytes`` bytes, the smallest
    ``page_id`` is the response and the others revisit it.  Rows that repeat
    a response's id are responses too.  Pages without id are left out, since
    nothing could refer to them.  A null url is left out of the headers, and
    line breaks in one are percent-encoded.
    """
    ship_by_value(__name__)

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda digest: base64.b32encode(bytes.fromhex(digest)).decode())

    payload = F.coalesce(F.col("html"), F.lit(""))
    heads = pages.filter("page_id IS NOT NULL").select("page_id", F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).cast("long").alias("bytes"))
    originals = heads.groupBy("sha1", "bytes").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    # Payloads held once need no lookup; only headers of repeated ones are joined by digest, and only those of revisits by page.
    repeated = originals.filter((F.col("n") > 1) & (F.col("bytes") >= min_payload_bytes)).drop("n")
    revisits = heads.join(repeated, ["sha1", "bytes"]).filter(F.col("page_id") != F.col("original")).select("page_id", "original").distinct()
    typed = pages.filter("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")
    is_revisit = F.col("original").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(is_revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("original")))),
        F.concat(F.lit("X-Page-Id: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    records = typed.withColumn("digest", base32(F.sha1(F.col("payload").cast("binary")))).select(F.concat(header, F.lit(CRLF * 2), block).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(archive: bytes) -> Iterator[dict]:
    """The header fields of each record in an archive, found by content lengths."""
    at, http_head = 0, len(HTTP_HEAD)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split(CRLF)[1:])
        size = int(fields["Content-Length"])
        yield {
            "page_id": int(fields["X-Page-Id"]),
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to_id": fields.get("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": size - http_head,
        }
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``, revisits resolved to the response they refer to.

    Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``; a revisit has the size of the payload it refers to.
    """
    ship_by_value(__name__)
    schema = pa.schema([("page_id", pa.int64()), *[(n, pa.string()) for n in ("record_id", "record_type", "refers_to_id", "payload_digest")], ("payload_bytes", pa.int64())])

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(list(parse(gzip.decompress(content.as_buffer()))), schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    ensure_checkpoint_dir(spark)
    records = files.mapInArrow(headers, RECORD).checkpoint()  # headers only
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").join(responses, "refers_to_id")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved = revisits.withColumn("payload_bytes", F.col("full_bytes")).select(*columns)
    return records.filter("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).select(*columns).unionByName(resolved)
