"""Stored WebDAV listing replies (PROPFIND ``multistatus`` documents) as rows.

Each reply is parsed on the executors with the built-in XML reader, one
struct per ``response`` element, so a link and its date can never drift
apart the way two separate path extractions can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.columns import http_date_to_timestamp, last_path_segment

# Shape of a reply: responses with a link and property groups (namespace prefixes ignored).
MULTISTATUS_SCHEMA = (
    "response array<struct<href: string, propstat: array<struct<prop: struct<"
    "getlastmodified: string, getcontentlength: string>>>>>"
)


def listing_entries(listings: DataFrame) -> DataFrame:
    """One row per listed entry: ``listing_id, pos, href, nome, last_modified, tamanho``.

    ``pos`` is the entry's 0-based place in its reply; ``nome`` is the last
    path segment of ``href`` (trailing slashes ignored, no URL decoding).  A
    present date that does not parse fails the job; absent values are NULL.
    """
    parsed = listings.select("listing_id", F.from_xml("xml", MULTISTATUS_SCHEMA, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}).alias("doc"))
    entries = parsed.select("listing_id", F.posexplode("doc.response").alias("pos", "r"))
    props = F.col("r.propstat.prop")
    modified = F.get(F.array_compact(props.getField("getlastmodified")), 0)
    length = F.get(F.array_compact(props.getField("getcontentlength")), 0)
    return entries.select(
        "listing_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.href").alias("href"),
        last_path_segment(F.col("r.href")).alias("nome"),
        http_date_to_timestamp(F.trim(modified)).alias("last_modified"),
        F.trim(length).try_cast("bigint").alias("tamanho"),
    )
