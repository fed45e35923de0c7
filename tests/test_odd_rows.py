"""Deliveries with NULL keys and repeated lookup codes: loads stop at the first bad month."""

import os

import pytest

from cadastra.operators.history import lead_history
from cadastra.plans import jobs, pipeline
from cadastra.plans.warehouse import Warehouse
from cadastra.sources.registry import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_first_month_violations_are_reported(spark, odd):
    v = jobs.key_violations(spark, odd)
    first = v.where("data_referencia = '2024-07'")
    assert first.where("tabela = 'leads_current' AND chave IS NULL").count() == 1
    assert first.where("tabela = 'dim_cnae'").count() > 0


def test_backfill_stops_before_writing_the_bad_month(spark, odd, scratch):
    est, emp, cn, mu = (read_table(spark, odd, n) for n in ("estabelecimentos", "empresas", "cnaes", "municipios"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(pipeline.KeyViolationError):
        pipeline.history_backfill(wh, est, emp, cn, mu)
    assert wh.read("leads").count() == 0
    assert wh.read("dim_cnae").count() == 0
    assert lead_history(est, emp, cn, mu).count() == 0


def test_lookup_load_stops_and_keeps_nothing(spark, odd):
    assert jobs.dim_cnae_incremental(spark, odd).count() == 0
    assert jobs.new_dimension_codes(spark, odd).count() == 0


def test_reports_over_raw_rows_still_run(spark, odd):
    assert jobs.duplicate_establishment_keys(spark, odd).count() > 0
    assert jobs.orphan_establishments(spark, odd).where("cnpj_basico IS NULL").count() >= 1
