"""Searches that build only the leads that can match give the pages of the whole history."""

import pytest
from pyspark.sql import functions as F

from cadastra.operators import history, search
from cadastra.plans import jobs
from cadastra.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS

MONTH = "2024-12"


@pytest.fixture(scope="module")
def whole(spark, small):
    return jobs.history(spark, small, until=MONTH).where(F.col("data_referencia") == MONTH).cache()


@pytest.mark.parametrize(("limit", "offset", "deep"), [(5, 0, False), (7, 20, False), (1000, 0, False), (5, 3, True)])
def test_pages_equal_those_of_the_whole_month(spark, small, whole, limit, offset, deep):
    after = whole.where("uf = 'SP'").orderBy("cnpj").collect()[4].cnpj if deep else None
    expected = search.by_uf(whole, "SP", MONTH, limit, offset, after).collect()
    assert jobs.leads_by_uf(spark, small, "SP", MONTH, limit, offset, after).collect() == expected and expected


def test_activity_town_and_state(spark, small, whole):
    lead = whole.where("municipio_nome is not null and uf is not null").orderBy(F.desc("cnpj")).first()
    asked = lead.cnae, lead.municipio_nome, lead.uf
    assert jobs.leads_by_cnae_municipio_uf(spark, small, *asked, MONTH).collect() == search.by_cnae_municipio_uf(whole, *asked, MONTH).collect()
    assert jobs.leads_by_cnae(spark, small, lead.cnae, MONTH).collect() == search.by_cnae(whole, lead.cnae, MONTH).collect()
    assert jobs.leads_by_uf(spark, small, "SP", "1999-01").count() == 0


def test_ids_whose_lead_shows_another_value_do_not_shorten_the_page(spark):
    # Made-up branches: the first twenty have a row in AC and another in SP, which their lead shows.
    def row(number, uf):
        given = {"cnpj_basico": f"{number:08}", "cnpj_ordem": "0001", "cnpj_dv": "10", "situacao_cadastral": "02", "uf": uf}
        return (*(given.get(f) for f in ESTABLISHMENT_FIELDS), MONTH, 0)

    stamps = "data_referencia string, publicado_em long"
    rows = [row(i, uf) for i in range(30) for uf in (("AC", "SP") if i < 20 else ("AC",))]
    est = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in ESTABLISHMENT_FIELDS) + ", " + stamps)
    emp = spark.createDataFrame([], ", ".join(f"{f} string" for f in COMPANY_FIELDS) + ", " + stamps)
    est, emp = (df.withColumn("publicado_em", F.timestamp_seconds("publicado_em")) for df in (est, emp))
    lookups = [spark.createDataFrame([("1", "x", MONTH)], f"codigo string, {t} string, data_referencia string") for t in ("descricao", "nome")]
    found = history.first_matching_leads(est, emp, *lookups, MONTH, {"uf": "AC"}, 6)
    assert sorted(r.cnpj[:8] for r in found.collect())[:6] == [f"{i:08}" for i in range(20, 26)]
