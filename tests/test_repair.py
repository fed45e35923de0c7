"""Replacing one stored month: corrections arrive, readers see one state, other months stay."""

import os

import pytest
from pyspark.sql import functions as F

from cadastra.plans import pipeline
from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS

STAMPS = ["data_referencia", "arquivo", "publicado_em"]
MONTHS = ("2024-09", "2024-10")


def _frame(spark, fields, rows):
    """Made-up rows with the given fields; all others are NULL."""
    schema = ", ".join(f"{f} string" for f in (*fields, *STAMPS))
    data = [tuple(r.get(f) for f in (*fields, *STAMPS)) for r in rows]
    return spark.createDataFrame(data, schema).withColumn("publicado_em", F.to_timestamp("publicado_em"))


def _branch(ordem, month, day, name, status="02", basico="00000001"):
    return {"cnpj_basico": basico, "cnpj_ordem": ordem, "cnpj_dv": "10", "situacao_cadastral": status, "nome_fantasia": name,
            "uf": "SP", "municipio": "0001", "cnae_fiscal_principal": "0000001", "data_referencia": month, "arquivo": "a", "publicado_em": f"2024-{day}"}


@pytest.fixture()
def tables(spark):
    rows = [_branch(o, m, d, "old") for m, d in zip(MONTHS, ("09-10", "10-10"), strict=True) for o in ("0001", "0002", "0003")]
    # Published late: one branch is renamed twice, one has closed, one is new.
    rows += [_branch("0001", "2024-10", "11-20", "older"), _branch("0001", "2024-10", "11-25", "new"),
             _branch("0002", "2024-10", "11-20", "gone", "08"), _branch("0004", "2024-10", "11-20", "added")]
    companies = [{"cnpj_basico": "00000001", "razao_social": n, "data_referencia": m, "arquivo": "a", "publicado_em": f"2024-{d}"}
                 for n, m, d in (("Z", "2024-09", "09-10"), ("Z", "2024-10", "10-10"), ("A", "2024-10", "11-20"))]
    codes = [spark.createDataFrame([("000000" + "1" if t == "descricao" else "0001", "x", m) for m in MONTHS[:1]], f"codigo string, {t} string, data_referencia string")
             for t in ("descricao", "nome")]
    return _frame(spark, ESTABLISHMENT_FIELDS, rows), _frame(spark, COMPANY_FIELDS, companies), *codes


def _names(history):
    return {(r.data_referencia, r.cnpj[8:12]): (r.nome_fantasia, r.razao_social) for r in history.collect()}


def test_late_corrections_replace_the_month_at_once(spark, scratch, tables):
    est, emp, cn, mu = tables
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    pipeline.history_backfill(wh, est, emp, cn, mu)
    before, reader = _names(wh.read("leads")), wh.read("leads")
    pipeline.repair_month(wh, est, emp, "2024-10")
    after = {("2024-10", "0001"): ("new", "A"), ("2024-10", "0003"): ("old", "A"), ("2024-10", "0004"): ("added", "A")}
    after |= {k: v for k, v in before.items() if k[0] == "2024-09"}
    assert _names(wh.read("leads")) == after
    # A reader that started before the switch still has the old month, whole.
    assert _names(reader) == before
    pipeline.repair_month(wh, est, emp, "2024-10")
    assert _names(wh.read("leads")) == after


def test_loads_after_a_repair_add_to_the_new_month(spark, scratch, tables):
    est, emp, cn, mu = tables
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    pipeline.history_backfill(wh, est, emp, cn, mu)
    pipeline.repair_month(wh, est, emp, "2024-10")
    month = [df.where(F.col("data_referencia") == "2024-10") for df in (est, emp, cn, mu)]
    pipeline.month_load(wh, *month, "2024-10")
    found = _names(wh.read("leads"))
    # The closed branch was active in an earlier publication, so this load finds it missing and adds it.
    assert sorted(k for k in found if k[0] == "2024-10") == [("2024-10", f"000{i}") for i in (1, 2, 3, 4)]
    assert found["2024-10", "0001"] == ("new", "A")


def test_broken_keys_change_nothing(spark, scratch, tables):
    est, emp, cn, mu = tables
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    pipeline.history_backfill(wh, est, emp, cn, mu)
    before = _names(wh.read("leads"))
    broken = est.unionByName(_frame(spark, ESTABLISHMENT_FIELDS, [_branch(None, "2024-10", "11-25", "no number")]))
    with pytest.raises(pipeline.KeyViolationError):
        pipeline.repair_month(wh, broken, emp, "2024-10")
    with pytest.raises(pipeline.EmptyFamilyError):
        pipeline.repair_month(wh, est, emp, "2023-01")
    assert _names(wh.read("leads")) == before and not wh.replaced_months()
