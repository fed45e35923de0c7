"""Text files of a month's leads: every text survives, states stay apart, a new export replaces the old one."""

import os

import pytest

from cadastra.plans.exports import export_month, read_export
from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA

# Made-up texts that a careless file format would change.
TEXTS = ["", " blank ", 'a "quoted" name', "a;b", "back\\slash\\", "two\nlines", "two\r\nlines", "São João", '"', "0012", None, "#x", ",", '\\"']


def _lead(cnpj, uf, name, month="2024-12"):
    return tuple({"cnpj": cnpj, "uf": uf, "razao_social": name, "email": name, "data_referencia": month}.get(c) for c in HISTORY_COLUMNS)


def test_exports_are_read_back_exactly(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    rows = [_lead(f"{i:014}", uf, name) for i, (uf, name) in enumerate((u, t) for u in ("SP", "sp", "", None, "a/b") for t in TEXTS)]
    wh.append("leads", spark.createDataFrame([*rows, _lead("1", "SP", "x", "2024-11")], HISTORY_SCHEMA))
    first = export_month(wh, "2024-12")
    found = read_export(wh, "2024-12").collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(rows)
    states = {r.arquivo: set() for r in found}
    for r in found:
        states[r.arquivo].add(r.uf)
        assert os.path.isfile(os.path.join(first, r.arquivo))
    assert all(len(s) == 1 for s in states.values()) and len(states) == 5
    with open(os.path.join(first, found[0].arquivo), encoding="utf-8", newline="") as file:
        assert file.readline() == ";".join(f'"{c}"' for c in HISTORY_COLUMNS) + "\n"

    wh.append("leads", spark.createDataFrame([_lead("2", "SP", "late")], HISTORY_SCHEMA))
    second = export_month(wh, "2024-12")
    assert read_export(wh, "2024-12").count() == len(rows) + 1
    assert second != first and not os.path.exists(first)


def test_months_without_leads_have_empty_exports(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    with pytest.raises(FileNotFoundError):
        read_export(wh, "2020-01")
    export_month(wh, "2020-01")
    assert read_export(wh, "2020-01").collect() == []
