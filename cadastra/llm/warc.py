"""WARC archives without repeated payloads.

Pages are written as WARC 1.1 records.  Of the pages with equal payloads the
one with the smallest id is stored as a ``response``; the others become
``revisit`` records that name it and carry no payload.  The headers are
shuffled by payload digest; payloads move at most once, to the page's record.

Spark writes the archives itself: a record is one text value, and the line
separator between values is the blank line that ends a WARC record.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.common import materialize
from cadastra.session import new_run_dir

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
# Records in one archive file, so that a reader can hold a whole file.
RECORDS_PER_FILE = 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

READ_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()),
])
READ_DDL = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, payload string")


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of the text in UTF-8: each 10 hex digits are 8 digits to the base 32."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """For every page whose payload an earlier page has: ``page_id, refers_to``.

    ``headers`` holds ``page_id, payload_digest`` and one row per page.  The
    first page of each repeated digest is found by a partial aggregation and
    stored, so that the join back is between two plain shuffles and Spark can
    split a digest that many pages share.
    """
    firsts = headers.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    repeated = materialize(firsts.where("pages > 1").select("payload_digest", "refers_to"))
    return headers.join(repeated, "payload_digest").where("page_id <> refers_to").select("page_id", "refers_to")


def _lines(*lines: Column | str) -> Column:
    return F.concat(*(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit(CRLF)) for x in lines))


def write_archives(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``page_id, url, html`` as WARC files under ``path``, which must not exist yet.

    NULL html is an empty payload, NULL urls become ``about:blank``, and line
    breaks and blanks in urls are percent-encoded.  Page ids must be distinct
    and not NULL.  Other columns are ignored; an empty table gives archives
    without records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20]", "%20")
    records = pages.select("page_id", url.alias("url"), html.alias("html"), base32_sha1(html).alias("payload_digest"))
    revisits = resolve_revisits(records.select("page_id", "payload_digest"))
    known = records.join(revisits, "page_id", "left")

    revisit = F.col("refers_to").isNotNull()
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), F.octet_length("html")), "")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    refers = F.when(revisit, _lines(
        F.concat(F.lit(f"WARC-Refers-To: <{PAGE_URN}"), F.col("refers_to"), F.lit(">")), f"WARC-Profile: {REVISIT_PROFILE}"))
    head = F.concat(
        _lines(
            "WARC/1.1",
            F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
            F.concat(F.lit(f"WARC-Record-ID: <{PAGE_URN}"), F.col("page_id"), F.lit(">")),
            F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        ),
        F.coalesce(refers, F.lit("")),
        _lines("Content-Type: application/http; msgtype=response",
               F.concat(F.lit("Content-Length: "), F.octet_length("block")), ""),
    )
    written = known.withColumn("block", block).select(F.concat(head, F.col("block")).alias("value"))
    (written.write.option("lineSep", RECORD_END).option("compression", compression)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an archive, plain or gzipped."""
    data = memoryview(gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive)
    whole, at = data.obj, 0
    while at < len(data):
        end = whole.index(b"\r\n\r\n", at)
        lines = whole[at:end].decode("utf-8").split(CRLF)
        fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        start = end + 4
        stop = start + int(fields["content-length"])
        yield fields, bytes(data[start:stop])
        at = stop + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(value: str | None) -> int | None:
        return int(value.strip("<>").removeprefix(PAGE_URN)) if value else None

    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in parse_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1])
                kind = fields["warc-type"]
                rows.append((
                    page(fields["warc-record-id"]), fields["warc-target-uri"], length,
                    fields["warc-payload-digest"].removeprefix("sha1:"), kind, page(fields.get("warc-refers-to")),
                    payload.decode("utf-8") if kind == "response" else None,
                ))
            columns = zip(*rows, strict=True) if rows else [[] for _ in READ_FIELDS]
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, READ_FIELDS, strict=True)], schema=READ_FIELDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; a revisit has no payload of its own (NULL)."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, READ_DDL)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages without repeated payloads, and list the records as read back from the archives."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
