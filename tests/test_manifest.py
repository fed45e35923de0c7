"""Listings, month choice and archive bookkeeping on made-up listing replies."""

import datetime

import pytest
from cadastra.sources.listings import listing_entries


def _response(href, modified=None, length=None, prefix="d"):
    parts = []
    if href is not None:
        parts.append(f"<{prefix}:href>{href}</{prefix}:href>")
    props = ""
    if modified:
        props += f"<{prefix}:getlastmodified>{modified}</{prefix}:getlastmodified>"
    if length is not None:
        props += f"<{prefix}:getcontentlength>{length}</{prefix}:getcontentlength>"
    parts.append(f"<{prefix}:propstat><{prefix}:prop>{props}</{prefix}:prop></{prefix}:propstat>")
    return f"<{prefix}:response>{''.join(parts)}</{prefix}:response>"


def _doc(*responses, prefix="d"):
    return f'<?xml version="1.0"?><{prefix}:multistatus xmlns:{prefix}="DAV:">{"".join(responses)}</{prefix}:multistatus>'


ROOT = _doc(
    _response("/dav/", "Mon, 20 Jan 2025 12:00:00 GMT"),
    _response("/dav/2024-12/", "Fri, 13 Dec 2024 10:00:00 GMT"),
    _response("/dav/2025-01/", "Sun, 05 Jan 2025 12:00:00 GMT"),
    _response("/dav/2024-13/", "Sat, 18 Jan 2025 12:00:00 GMT"),
    _response("/dav/2024-1/", "Sat, 18 Jan 2025 12:00:00 GMT"),
    _response("/dav/temp/", "Sat, 18 Jan 2025 12:00:00 GMT"),
    _response("/dav/2024-12/", "Thu, 16 Jan 2025 08:00:00 GMT"),
    _response("/dav/2023-05/"),
    _response(None, "Mon, 20 Jan 2025 12:00:00 GMT"),
)
MONTH = _doc(
    _response("/dav/2025-01/", "Sun, 05 Jan 2025 12:00:00 GMT"),
    _response("/dav/2025-01/Empresas0.zip", "Sun, 05 Jan 2025 12:00:00 GMT", 10),
    _response("/dav/2025-01/CNAES.ZIP", "Sun, 05 Jan 2025 12:00:00 GMT", 5),
    _response("/dav/2025-01/Socios0.zip", "Sun, 05 Jan 2025 12:00:00 GMT", 7),
    _response("/dav/2025-01/Empresas0.csv", "Sun, 05 Jan 2025 12:00:00 GMT", 7),
    _response("/dav/2025-01/Estabelecimentos1.zip", "Sun, 05 Jan 2025 12:00:00 GMT", 9, prefix="x"),
    prefix="d",
)


def _listings(spark, month_doc=MONTH):
    obtained = datetime.datetime(2025, 1, 20, 12, 0)
    return spark.createDataFrame(
        [("L0", "/", ROOT, obtained), ("L1", "/2025-01/", month_doc, obtained)],
        "listing_id string, pasta string, xml string, obtido_em timestamp",
    )


def test_entries_keep_position_names_and_dates(spark):
    rows = {(r.listing_id, r.pos): r for r in listing_entries(_listings(spark)).collect()}
    assert rows[("L0", 1)].nome == "2024-12"
    assert rows[("L0", 1)].last_modified == datetime.datetime(2024, 12, 13, 10, 0)
    assert rows[("L0", 7)].last_modified is None
    assert rows[("L0", 8)].href is None and rows[("L0", 8)].nome is None
    assert rows[("L1", 1)].tamanho == 10


def test_unparseable_date_fails(spark):
    bad = _doc(_response("/dav/2025-01/", "Someday, 99 Foo 2025"))
    df = spark.createDataFrame([("L9", "/", bad, None)], "listing_id string, pasta string, xml string, obtido_em timestamp")
    with pytest.raises(Exception):
        listing_entries(df).collect()
