"""Lead consolidation on a hand-checked month of made-up rows."""

from cadastra.operators.leads import build_leads
from cadastra.schemas import ESTABLISHMENT_FIELDS, LEAD_COLUMNS, strings


def _establishment(**values):
    return tuple(values.get(f) for f in ESTABLISHMENT_FIELDS)


# Made-up delivery: two duplicates of one id, an inactive branch, an unpadded
# status, unknown codes, a company name with ';' and quotes.
ESTABLISHMENTS = [
    _establishment(cnpj_basico="00000001", cnpj_ordem="0001", cnpj_dv="91", nome_fantasia="ALFA", situacao_cadastral="02",
                   cnae_fiscal_principal="4711302", municipio="7107", uf="SP", correio_eletronico="a@alfa.example",
                   ddd1="11", telefone1="30000001"),
    _establishment(cnpj_basico="00000001", cnpj_ordem="0002", cnpj_dv="72", nome_fantasia="ALFA RIO", situacao_cadastral="08",
                   cnae_fiscal_principal="4711302", municipio="6001", uf="RJ", ddd1="21", telefone1="30000009"),
    _establishment(cnpj_basico="00000002", cnpj_ordem="0001", cnpj_dv="36", nome_fantasia="BETA", situacao_cadastral="02",
                   cnae_fiscal_principal="6201501", municipio="6001", uf="RJ", ddd1="21", telefone1="30000002"),
    _establishment(cnpj_basico="00000002", cnpj_ordem="0001", cnpj_dv="36", nome_fantasia="ZETA", situacao_cadastral="02",
                   cnae_fiscal_principal="4711302", municipio="7107", uf="SP", correio_eletronico="b@beta.example",
                   ddd1="11", telefone1="90000003"),
    _establishment(cnpj_basico="00000003", cnpj_ordem="0001", cnpj_dv="80", situacao_cadastral="02",
                   cnae_fiscal_principal="9999999", municipio="9999", uf="MG", telefone1="30000004"),
    _establishment(cnpj_basico="00000004", cnpj_ordem="0001", cnpj_dv="25", nome_fantasia="GAMA", situacao_cadastral="2",
                   cnae_fiscal_principal="4711302", municipio="7107", uf="SP", ddd1="11", telefone1="30000005"),
]
COMPANIES = [
    ("00000001", "ALFA LTDA", "2062", "49", "1000,00", "01", None),
    ("00000002", 'BETA; FILHOS "BF" SA', "2054", "10", "5000,00", "05", None),
]
CNAES = [("4711302", "SUPERMERCADOS"), ("6201501", "DESENVOLVIMENTO DE SOFTWARE")]
MUNICIPIOS = [("7107", "SAO PAULO"), ("6001", "RIO DE JANEIRO")]

EXPECTED = {
    ("00000001000191", "ALFA LTDA", "ALFA", "SAO PAULO", "SP", "4711302", "SUPERMERCADOS", "01", "2062",
     "a@alfa.example", "1130000001"),
    ("00000002000136", 'BETA; FILHOS "BF" SA', "ZETA", "SAO PAULO", "SP", "6201501", "SUPERMERCADOS", "05", "2054",
     "b@beta.example", "2130000002"),
    ("00000003000180", None, None, None, "MG", "9999999", None, None, None, None, None),
}


def _inputs(spark):
    from cadastra.schemas import COMPANY_FIELDS

    return (
        spark.createDataFrame(ESTABLISHMENTS, strings(ESTABLISHMENT_FIELDS)),
        spark.createDataFrame(COMPANIES, strings(COMPANY_FIELDS)),
        spark.createDataFrame(CNAES, "codigo string, descricao string"),
        spark.createDataFrame(MUNICIPIOS, "codigo string, nome string"),
    )


def test_golden_month(spark):
    leads = build_leads(*_inputs(spark))
    assert leads.columns == LEAD_COLUMNS
    assert {tuple(r) for r in leads.collect()} == EXPECTED


def test_legacy_swap_trades_size_and_legal_form(spark):
    leads = {r.cnpj: r for r in build_leads(*_inputs(spark), legacy_swap=True).collect()}
    assert (leads["00000001000191"].porte_empresa, leads["00000001000191"].natureza_juridica) == ("2062", "01")


def test_duplicate_companies_do_not_duplicate_leads(spark):
    est, emp, cn, mu = _inputs(spark)
    doubled = emp.unionByName(emp).unionByName(
        spark.createDataFrame([("00000001", "ALFA ZZ", "2062", "49", "1,00", "03", None)], emp.schema)
    )
    leads = {r.cnpj: r for r in build_leads(est, doubled, cn, mu).collect()}
    assert len(leads) == 3
    assert leads["00000001000191"].razao_social == "ALFA ZZ"
    assert leads["00000001000191"].porte_empresa == "03"


def test_row_order_does_not_matter(spark):
    est, emp, cn, mu = _inputs(spark)
    shuffled = spark.createDataFrame(list(reversed(ESTABLISHMENTS)), est.schema).repartition(3)
    assert {tuple(r) for r in build_leads(shuffled, emp, cn, mu).collect()} == EXPECTED
