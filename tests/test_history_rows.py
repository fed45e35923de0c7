"""The lead history of two small months, written out by hand, and searches in it."""

import pytest

from cadastra.operators import history
from cadastra.plans import jobs, pipeline
from cadastra.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS
from cadastra.sources import registry as registry_tables
from cadastra.sources.registry import publication_list

PUBLISHED = ", data_referencia string, arquivo string, publicado_em string"


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    """Made-up deliveries: one branch changes its e-mail, one closes, one opens."""
    folder = str(tmp_path_factory.mktemp("registry"))

    def save(name, fields, rows):
        schema = ", ".join(f"{f} string" for f in fields) + PUBLISHED
        table = [tuple(r.get(f) for f in fields) + (m, "F", f"{m}-20 00:00:00") for m, r in rows]
        df = spark.createDataFrame(table, schema)
        df.selectExpr("* except (publicado_em)", "to_timestamp(publicado_em) AS publicado_em").write.parquet(f"{folder}/{name}.parquet")

    def branch(root, order, **more):
        return {"cnpj_basico": root, "cnpj_ordem": order, "cnpj_dv": "00", "situacao_cadastral": "02", "uf": "SP",
                "cnae_fiscal_principal": "4711302", "municipio": "7107", "ddd1": "11", "telefone1": "5550100", **more}

    save("estabelecimentos", ESTABLISHMENT_FIELDS, [
        ("2024-07", branch("10000000", "0001", correio_eletronico="a@x")),
        ("2024-07", branch("10000000", "0002", uf="RJ")),
        ("2024-08", branch("10000000", "0001", correio_eletronico="b@x")),
        ("2024-08", branch("10000000", "0002", situacao_cadastral="08")),
        ("2024-08", branch("20000000", "0001", telefone1=None)),
    ])
    save("empresas", COMPANY_FIELDS, [
        (m, {"cnpj_basico": "10000000", "razao_social": "UM", "porte_empresa": "01", "natureza_juridica": "2062"}) for m in ("2024-07", "2024-08")])
    for name, text, row in (("cnaes", "descricao", ("4711302", "Mercado")), ("municipios", "nome", ("7107", "SAO PAULO"))):
        spark.createDataFrame([(*row, m) for m in ("2024-07", "2024-08")], f"codigo string, {text} string, data_referencia string").write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((r.cnpj, r.data_referencia, r.razao_social, r.uf, r.cnae_descricao, r.municipio_nome, r.email, r.telefone) for r in df.collect())


FIRST = ("10000000000100", "2024-07", "UM", "SP", "Mercado", "SAO PAULO", "a@x", "115550100")
CLOSING = ("10000000000200", "2024-07", "UM", "RJ", "Mercado", "SAO PAULO", None, "115550100")
CHANGED = ("10000000000100", "2024-08", "UM", "SP", "Mercado", "SAO PAULO", "b@x", "115550100")
OPENED = ("20000000000100", "2024-08", None, "SP", "Mercado", "SAO PAULO", None, None)


def test_history(spark, registry):
    assert _rows(jobs.history(spark, registry)) == sorted([FIRST, CLOSING, CHANGED, OPENED])
    assert _rows(jobs.history_backfill(spark, registry)) == sorted([FIRST, CLOSING, CHANGED, OPENED])


def test_searches(spark, registry):
    assert _rows(jobs.leads_by_uf(spark, registry, uf="SP", month="2024-08")) == [CHANGED, OPENED]
    assert _rows(jobs.lead_by_cnpj(spark, registry, cnpj=CLOSING[0], month="2024-07")) == [CLOSING]
    assert _rows(jobs.leads_by_cnae_municipio_uf(
        spark, registry, cnae="4711302", municipio="SAO PAULO", uf="RJ", month="2024-07")) == [CLOSING]
    assert _rows(jobs.leads_page(spark, registry)) == sorted([FIRST, CLOSING, CHANGED, OPENED])


def test_changes(spark, registry):
    changes = {tuple(r) for r in jobs.lead_field_changes(spark, registry).collect()}
    assert len(changes) == 1 and {"a@x", "b@x"} <= set(next(iter(changes)))


def test_first_load_lists_deliveries_once(spark, registry, monkeypatch):
    listed = []

    def counted(df, month=None):
        if month is None:
            listed.append("cnpj_ordem" in df.columns)
        return publication_list(df, month)

    for module in (registry_tables, history, pipeline, jobs):
        monkeypatch.setattr(module, "publication_list", counted, raising=False)
    assert _rows(jobs.repair_month_snapshot(spark, registry, "2024-08")) == [CHANGED, OPENED]
    assert sorted(listed) == [False, True]
