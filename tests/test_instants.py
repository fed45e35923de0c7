"""Publication instants and link texts are taken exactly as delivered."""

import os
import time

import pytest

from cadastra.sources.listings import listing_entries
from cadastra.sources.registry import first_publication


@pytest.fixture()
def driver_in_new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    os.environ.setdefault("TZ", "UTC")
    time.tzset()


def test_publication_in_an_hour_that_occurs_twice(spark, driver_in_new_york):
    instants = ["2024-11-03 05:30:00", "2024-11-03 06:30:00"]
    rows = spark.createDataFrame([("2024-10", i) for i in instants], "data_referencia string, p string")
    published = rows.selectExpr("data_referencia", "to_timestamp(p) AS publicado_em", "p")
    assert [r.p for r in first_publication(published).collect()] == instants[:1]
    assert [r.p for r in first_publication(published.where("p > '2024-11-03 06'")).collect()] == instants[1:]


def test_link_keeps_its_line_break(spark):
    xml = "<multistatus><response><href>/dav/2025-01\n</href></response></multistatus>"
    entry = listing_entries(spark.createDataFrame([(1, xml)], "listing_id int, xml string")).first()
    assert entry.href == "/dav/2025-01\n" and entry.nome == "2025-01\n"
