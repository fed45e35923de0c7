"""Repaired ids, data as of a month, life tables and publication versions, on small made-up rows."""

from datetime import datetime

import pytest

from cadastra.operators.enrichment import as_known_then
from cadastra.operators.identifiers import repaired_ids
from cadastra.operators.survival import life_table
from cadastra.plans.pipeline import KeyViolationError
from cadastra.plans.publications import lead_versions
from cadastra.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS, ESTABLISHMENT_KEY, HISTORY_COLUMNS, HISTORY_SCHEMA


def _digits(root):
    """Both check digits, by the plain rule."""
    for weights in ([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]):
        rest = sum((ord(c) - 48) * w for c, w in zip(root, weights, strict=True)) % 11
        root += str(0 if rest < 2 else 11 - rest)
    return root


def test_ids_are_repaired(spark):
    rows = [("11222333", "0001", "81"), ("11222333", "1", "81"), ("12ABC345", "01DE", "35"), ("12ABC345", "01DE", None), ("12abc345", "0001", "00"),
            (None, "0001", "00"), ("", "0001", "00"), ("123456789", "0001", "00"), ("1 ", "0001", "00"), ("1\n", "0001", "00"), ("7", "12", "x")]
    df = spark.createDataFrame([*rows, rows[0], rows[5]], ", ".join(f"{c} string" for c in ESTABLISHMENT_KEY))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in repaired_ids(df).collect()}
    assert len(found) == len(rows)
    for basico, ordem, dv in rows:
        sound = basico and len(basico) <= 8 and basico.isalnum() and basico == basico.upper()
        right = _digits(basico.zfill(8) + ordem.zfill(4)) if sound else None
        times = 2 if (basico, ordem, dv) in (rows[0], rows[5]) else 1
        assert found[basico, ordem, dv] == (times, right, right is not None and dv is not None and basico + ordem + dv == right)
    assert found[rows[0]][1:] == ("11222333000181", True) and found[rows[2]][1:] == ("12ABC34501DE35", True)


def test_records_get_the_data_of_their_month(spark):
    history = spark.createDataFrame([tuple({"cnpj": c, "uf": u, "data_referencia": m}.get(x) for x in HISTORY_COLUMNS)
                                     for c, u, m in (("1", "A", "2024-02"), ("1", "B", "2024-04"), ("2", None, "2024-03"))], HISTORY_SCHEMA)
    asked = [(i, c, m) for i, (c, m) in enumerate((c, m) for c in ("1", "2", "3", None) for m in ("2024-01", "2024-02", "2024-03", "2024-05", None))]
    found = {r.fatura: (r.data_referencia, r.uf) for r in as_known_then(spark.createDataFrame(asked, "fatura long, cnpj string, mes string"), history).collect()}
    assert len(found) == len(asked)
    known = {("1", "2024-02"): ("2024-02", "A"), ("1", "2024-03"): ("2024-02", "A"), ("1", "2024-05"): ("2024-04", "B"),
             ("2", "2024-03"): ("2024-03", None), ("2", "2024-05"): ("2024-03", None)}
    assert all(found[i] == known.get((c, m), (None, None)) for i, c, m in asked)


def test_life_table(spark):
    def row(branch, month, start, cnae="4711302"):
        return ("1", branch, "0", cnae, start, month)

    rows = [row("a", m, "20230115") for m in ("2024-01", "2024-02", "2024-04")]  # stays in the month that counts
    rows += [row("b", "2024-01", "20230131"), row("c", "2024-01", "20230230"), row("d", "2024-01", "20240201"), row("e", "2024-01", None)]
    rows += [row("f", "2024-01", "20220101", None), row("f", "2024-01", "20210101", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*ESTABLISHMENT_KEY, "cnae_fiscal_principal", "data_inicio_atividade", "data_referencia")))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in life_table(df, ["2024-01", "2024-02", "2024-04"]).collect()}
    assert found == {("47", 1): (2, 1, pytest.approx(0.5**12)), (None, 3): (1, 1, 0.0)}


STAMPS = "data_referencia", "arquivo"


def _table(spark, fields, rows):
    schema = ", ".join(f"{f} string" for f in (*fields, *STAMPS)) + ", publicado_em timestamp"
    return spark.createDataFrame([tuple(r.get(f) for f in (*fields, *STAMPS, "publicado_em")) for r in rows], schema)


def test_leads_as_known_after_each_publication(spark):
    day = [datetime(2024, 10, d) for d in range(1, 6)]

    def branch(ordem, at, name, status="02", basico="00000001"):
        return {"cnpj_basico": basico, "cnpj_ordem": ordem, "cnpj_dv": "10", "situacao_cadastral": status, "nome_fantasia": name,
                "data_referencia": "2024-10", "publicado_em": day[at]}

    est = _table(spark, ESTABLISHMENT_FIELDS, [
        branch("0001", 0, "x"), branch("0002", 0, "x"), branch("0003", 0, None),
        branch("0001", 1, "x"), branch("0002", 1, "x", "08"), branch("0002", 3, "x"), branch("0003", 3, "")])
    emp = _table(spark, COMPANY_FIELDS, [{"cnpj_basico": "00000001", "razao_social": n, "data_referencia": "2024-10", "publicado_em": day[at]} for n, at in (("A", 0), ("B", 4))])
    codes = [spark.createDataFrame([], f"codigo string, {t} string") for t in ("descricao", "nome")]
    found = sorted(((r.cnpj[8:12], r.razao_social, r.nome_fantasia, r.conhecido_de.day, r.conhecido_ate and r.conhecido_ate.day)
                   for r in lead_versions(est, emp, *codes).collect()), key=str)
    assert found == sorted([
        ("0001", "A", "x", 1, 5), ("0001", "B", "x", 5, None),
        ("0002", "A", "x", 1, 2), ("0002", "A", "x", 4, 5), ("0002", "B", "x", 5, None),
        ("0003", "A", None, 1, 4), ("0003", "A", "", 4, 5), ("0003", "B", "", 5, None)], key=str)
    with pytest.raises(KeyViolationError):
        lead_versions(est.unionByName(_table(spark, ESTABLISHMENT_FIELDS, [branch(None, 2, "y")])), emp, *codes)
