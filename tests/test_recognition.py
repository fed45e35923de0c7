"""Companies are recognised by misspelt names, towns and contacts; unknown and ambiguous ones are left open."""

import os

from cadastra.operators.recognition import recognised

LEAD_COLUMNS = "cnpj string, razao_social string, nome_fantasia string, municipio_nome string, uf string, telefone string, email string"
# Made-up companies and clients.
LEADS = [
    ("11111111000101", "PADARIA SÃO JOÃO LTDA", None, "CAMPINAS", "SP", "1155550000", "a@example.com"),
    ("11111111000202", "PADARIA SÃO JOÃO LTDA", None, "SANTOS", "SP", None, None),
    ("22222222000101", "OFICINA MECANICA ESTRELA LTDA", None, "CAMPINAS", "SP", None, None),
    ("33333333000101", None, "FILIAL", "CURITIBA", "PR", "4155550000", None),
    ("44444444000101", None, "FILIAL", "CURITIBA", "PR", None, "b@example.com"),
    ("55555555000101", None, None, None, None, None, None),
]
CLIENTS = {
    "accents and a letter lost": (("PADARIA SAO JOO LTDA", "CAMPINAS", "SP", None, None), "11111111"),
    "another branch": (("PADRIA SAO JOAO LTDA", "SANTS", "SP", None, None), "11111111"),
    "another company": (("OFICINA MECANICA ESTRELA LTA", "CAMPINAS", "SP", None, None), "22222222"),
    "not among the leads": (("LIVRARIA DO PORTO LTDA", "CAMPINAS", "SP", None, None), None),
    "could be two": (("FILIAL", "CURITIBA", "PR", None, None), None),
    "told apart by phone": (("FILIAL", "CURITIBA", "PR", "4155550000", None), "33333333"),
    "told apart by e-mail": (("FILAL", "CURITIBA", "PR", None, "B@example.com"), "44444444"),
    "nothing known": ((None, None, None, None, None), None),
}


def test_clients_are_recognised(spark):
    leads = spark.createDataFrame(LEADS, "cnpj string, razao_social string, nome_fantasia string, municipio_nome string, uf string, telefone string, email string")
    rows = [(name, *values) for name, (values, _) in CLIENTS.items()]
    schema = "cliente string, nome string, municipio_nome string, uf string, telefone string, email string"
    found = recognised(spark.createDataFrame(rows, schema), leads).collect()
    assert {r.cliente: r.empresa for r in found} == {name: company for name, (_, company) in CLIENTS.items()}
    assert len(found) == len(CLIENTS)
    assert recognised(spark.createDataFrame([], schema), leads).count() == 0
    assert [r.empresa for r in recognised(spark.createDataFrame(rows[:1], schema), leads.limit(0)).collect()] == [None]


def _written(spark) -> int:
    """Bytes that Spark holds on local disks."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(os.path.join(at, f)) for top in folders for at, _, files in os.walk(top.getPath()) for f in files)


def test_a_company_with_many_leads_is_compared_once(spark):
    """Made-up leads of one company, each with a client that is it."""
    n = 2000
    leads = spark.range(n).selectExpr(
        "'11111111' || lpad(id, 6, '0') cnpj", "'REDE DE VAREJO VALORIA LTDA' razao_social", "string(null) nome_fantasia",
        "'TOWN ' || id % 7 municipio_nome", "'SP' uf", "string(id) telefone", "string(null) email")
    clients = leads.selectExpr("cnpj cliente", "replace(razao_social, 'VALORIA', 'VALOIA') nome", "municipio_nome", "uf", "string(null) telefone", "email")
    before = _written(spark)
    assert recognised(clients, leads).where("empresa = '11111111'").count() == n
    assert _written(spark) - before < 3_000_000


def test_a_name_without_five_right_letters_in_a_row(spark):
    leads = spark.createDataFrame(LEADS[:1] + [("66666666000101", "RANE CASA", None, "CAMPINAS", "SP", None, None)], LEAD_COLUMNS)
    client = spark.createDataFrame([("x", "RAXE CAXA", "CAMPINAS", "SP", None, None)], "cliente string, nome string, municipio_nome string, uf string, telefone string, email string")
    assert [r.empresa for r in recognised(client, leads).collect()] == ["66666666"]
