"""Paged searches: bounds, stable order, exact filters."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadastra.operators import search
from cadastra.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA


def test_page_bounds():
    assert search.page_bounds() == (100, 0)
    assert search.page_bounds(1000, 0) == (1000, 0)
    assert search.page_bounds(5000, 3) == (1000, 3)
    with pytest.raises(ValueError):
        search.page_bounds(0, 0)
    with pytest.raises(ValueError):
        search.page_bounds(10, -1)


def _history(spark):
    # Made-up snapshot rows: one cnpj in several months, ties in cnpj across months.
    rows = []
    for i in range(23):
        for month in ("2024-07", "2024-08", "2024-09")[: 1 + i % 3]:
            uf = "SP" if i % 2 else "sp"
            rows.append((f"{i:014d}", "R", "N", "CIDADE", uf, f"{i % 4:07d}", "D", "01", "2062", None, None, month))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


@settings(max_examples=6, deadline=None)
@given(size=st.integers(min_value=1, max_value=17))
def test_pages_concatenate_to_the_ordered_history(spark, size):
    h = _history(spark)
    expected = sorted((tuple(r) for r in h.collect()), key=lambda r: (r[0], r[-1]))
    pages, offset = [], 0
    while True:
        page = [tuple(r) for r in search.list_leads(h, size, offset).collect()]
        if not page:
            break
        pages.extend(page)
        offset += size
    assert pages == expected


def test_filters_are_exact(spark):
    h = _history(spark)
    assert search.by_uf(h, "sp", "2024-07").count() > 0
    assert all(r.uf == "SP" for r in search.by_uf(h, "SP", "2024-07").collect())
    assert search.by_uf(h, " SP", "2024-07").count() == 0
    assert search.get_lead(h, "00000000000001", "2024-07").count() == 1
    assert search.get_lead(h, "0000000000001", "2024-07").count() == 0
    assert search.by_cnae(h, "0000001", "2024-08").columns == HISTORY_COLUMNS


def test_page_plan_is_a_top_k(spark):
    plan = search.by_uf(_history(spark), "SP", "2024-07", 10, 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_cnpj_is_matches_every_split_of_the_id(spark):
    from cadastra.functions.columns import cnpj_is

    # Made-up unpadded id parts: two splits of "1234" and near misses.
    rows = [("1", "23", "4"), ("12", "3", "4"), ("", "1234", ""), ("123", "4", None), ("1", "2", "34x"), ("2", "3", "4")]
    df = spark.createDataFrame(rows, "cnpj_basico string, cnpj_ordem string, cnpj_dv string")
    got = sorted(tuple(r) for r in df.where(cnpj_is("1234")).collect())
    assert got == sorted([("1", "23", "4"), ("12", "3", "4"), ("", "1234", "")])


@settings(max_examples=6, deadline=None)
@given(size=st.integers(min_value=1, max_value=17))
def test_keyset_pages_concatenate_to_the_ordered_history(spark, size):
    h = _history(spark)
    expected = sorted((tuple(r) for r in h.collect()), key=lambda r: (r[0], r[-1]))
    pages, after = [], None
    while True:
        page = [tuple(r) for r in search.list_leads(h, size, after=after).collect()]
        if not page:
            break
        pages.extend(page)
        after = (page[-1][0], page[-1][-1])
    assert pages == expected


def test_keyset_bound_reaches_the_scan(spark, scratch):
    import os

    path = os.path.join(scratch, "historico")
    _history(spark).write.parquet(path)
    page = search.list_leads(spark.read.parquet(path), 5, after=("00000000000004", "2024-08"))
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(cnpj,00000000000004)" in plan
    assert [(r.cnpj, r.data_referencia) for r in page.collect()][:2] == [("00000000000005", "2024-07"), ("00000000000005", "2024-08")]


def test_keyset_pages_of_one_state(spark):
    h = _history(spark)
    expected = [tuple(r) for r in search.by_uf(h, "SP", "2024-07", 1000).collect()]
    pages, after = [], None
    while True:
        page = [tuple(r) for r in search.by_uf(h, "SP", "2024-07", 3, after=after).collect()]
        if not page:
            break
        pages.extend(page)
        after = page[-1][0]
    assert pages == expected and len(expected) > 3
