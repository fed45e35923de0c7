"""Estimates and samples against exact brute-force answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadastra.operators import approx
from cadastra.plans import jobs
from cadastra.sources.registry import first_publication, read_table


@pytest.fixture(scope="module")
def history_rows(spark, small):
    rows = jobs.history(spark, small).collect()
    return spark.createDataFrame(rows, jobs.history(spark, small).schema), rows


def test_distinct_companies_within_five_percent(spark, history_rows):
    h, rows = history_rows
    exact = Counter()
    roots = {}
    for r in rows:
        roots.setdefault((r.data_referencia, r.uf), set()).add(r.cnpj[:8])
    exact = {k: len(v) for k, v in roots.items()}
    est = {(r.data_referencia, r.uf): r.empresas_estimadas for r in approx.distinct_companies_by_uf(h).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] >= 0 and abs(est[k] - v) <= 0.05 * v


def test_sample_is_seeded_and_within_bounds(spark, history_rows):
    h, rows = history_rows
    sample = approx.bernoulli_sample(h, 0.01, 7, ["cnpj", "data_referencia"])
    again = approx.bernoulli_sample(h.repartition(5), 0.01, 7, ["cnpj", "data_referencia"])
    first = sorted(tuple(r) for r in sample.select("cnpj", "data_referencia").collect())
    assert first == sorted(tuple(r) for r in again.select("cnpj", "data_referencia").collect())
    strata = Counter((r.data_referencia, r.uf) for r in rows)
    got = Counter((r.data_referencia, r.uf) for r in sample.collect())
    for k, n in strata.items():
        assert abs(got.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    big = approx.bernoulli_sample(h, 0.5, 7, ["cnpj", "data_referencia"]).count()
    assert abs(big - 0.5 * len(rows)) <= 4 * math.sqrt(0.25 * len(rows))


def test_top_municipios_match_exact_counts(spark, small):
    est = first_publication(read_table(spark, small, "estabelecimentos"))
    rows = est.where("situacao_cadastral = '02'").select("data_referencia", "municipio").collect()
    exact = Counter((r.data_referencia, r.municipio) for r in rows)
    top = approx.top_municipios(est, 20).collect()
    per_month = Counter(r.data_referencia for r in top)
    assert all(v <= 20 for v in per_month.values())
    for r in top:
        assert r.linhas_estimadas == exact[(r.data_referencia, r.municipio)]
    for month in per_month:
        counts = sorted((v for (m, _), v in exact.items() if m == month), reverse=True)
        listed = {r.municipio for r in top if r.data_referencia == month}
        cut = counts[min(19, len(counts) - 1)]
        must = {c for (m, c), v in exact.items() if m == month and v > cut}
        assert must <= listed


def test_status_transitions_balance(spark, small):
    df = jobs.status_transitions(spark, small)
    assert df.where(F.col("de").eqNullSafe(F.col("para"))).count() == 0


def test_loaded_month_without_leads_is_reported(spark):
    from cadastra.operators.reports import month_load_report

    # Made-up months: the second one has no active establishment.
    est = spark.createDataFrame([("2024-01", "02"), ("2024-02", "08")], "data_referencia string, situacao_cadastral string")
    leads = spark.createDataFrame([("2024-01", "A", None, "x", None)],
                                  "data_referencia string, razao_social string, cnae_descricao string, municipio_nome string, telefone string")
    rows = sorted(map(tuple, month_load_report(est, leads).collect()))
    assert rows == [("2024-01", 1, 1, 1, 0, 1, 0, 1), ("2024-02", 1, 0, 0, 0, 0, 0, 0)]
