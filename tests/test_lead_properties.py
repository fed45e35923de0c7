"""Lead build against a plain-Python consolidation on random small deliveries."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadastra.operators.leads import build_leads
from cadastra.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS, strings

# Small made-up value domains, with NULLs, unpadded and case variants.
ROOTS = st.sampled_from(["00000001", "00000002", "1", None])
BRANCHES = st.sampled_from(["0001", "0002", "1", None])
DIGITS = st.sampled_from(["11", "22", None])
STATUS = st.sampled_from(["02", "02", "2", " 02", "08", None])
CODES = st.sampled_from(["A1", "B2", "Z9", None])
TOWNS = st.sampled_from(["T1", "T2", "T9", None])
TEXT = st.sampled_from(["x", "Y", "y ", "", None])


def _row(values):
    return tuple(values.get(f) for f in ESTABLISHMENT_FIELDS)


establishment = st.fixed_dictionaries(
    {
        "cnpj_basico": ROOTS,
        "cnpj_ordem": BRANCHES,
        "cnpj_dv": DIGITS,
        "situacao_cadastral": STATUS,
        "nome_fantasia": TEXT,
        "cnae_fiscal_principal": CODES,
        "municipio": TOWNS,
        "uf": st.sampled_from(["SP", "sp", None]),
        "correio_eletronico": TEXT,
        "ddd1": st.sampled_from(["11", None]),
        "telefone1": st.sampled_from(["9", "8", None]),
    }
)
company = st.tuples(ROOTS, TEXT, st.sampled_from(["2062", "2135", None]), st.sampled_from(["01", "05", None]))


def _expected(ests, comps, cnaes, towns):
    groups = {}
    for e in ests:
        if e["situacao_cadastral"] != "02":
            continue
        key = (e["cnpj_basico"], e["cnpj_ordem"], e["cnpj_dv"])
        pairs = [c for c in comps if e["cnpj_basico"] is not None and c[0] == e["cnpj_basico"]] or [None]
        for c in pairs:
            groups.setdefault(key, []).append((e, c))

    def mx(values):
        present = [v for v in values if v is not None]
        return max(present, key=lambda s: s.encode("utf-8")) if present else None

    out = set()
    for key, rows in groups.items():
        cnpj = None if None in key else "".join(key)
        es = [e for e, _ in rows]
        cs = [c for _, c in rows if c is not None]
        out.add((
            cnpj,
            mx(c[1] for c in cs),
            mx(e["nome_fantasia"] for e in es),
            mx(towns.get(e["municipio"]) for e in es),
            mx(e["uf"] for e in es),
            mx(e["cnae_fiscal_principal"] for e in es),
            mx(cnaes.get(e["cnae_fiscal_principal"]) for e in es),
            mx(c[3] for c in cs),
            mx(c[2] for c in cs),
            mx(e["correio_eletronico"] for e in es),
            mx(None if e["ddd1"] is None or e["telefone1"] is None else e["ddd1"] + e["telefone1"] for e in es),
        ))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ests=st.lists(establishment, min_size=1, max_size=14), comps=st.lists(company, max_size=5))
def test_build_leads_matches_plain_python(spark, ests, comps):
    cnaes = {"A1": "ATIVIDADE A", "B2": "atividade b "}
    towns = {"T1": "CIDADE", "T2": " CIDADE"}
    est_df = spark.createDataFrame([_row(e) for e in ests], strings(ESTABLISHMENT_FIELDS))
    emp_rows = [(c[0], c[1], c[2], None, None, c[3], None) for c in comps]
    emp_df = spark.createDataFrame(emp_rows, strings(COMPANY_FIELDS))
    cn_df = spark.createDataFrame(list(cnaes.items()), "codigo string, descricao string")
    mu_df = spark.createDataFrame(list(towns.items()), "codigo string, nome string")
    # empty strings stand for text as delivered; the CSV reader maps empty fields to NULL before this step
    got = {tuple(r) for r in build_leads(est_df, emp_df, cn_df, mu_df).collect()}
    assert got == _expected(ests, comps, cnaes, towns)
