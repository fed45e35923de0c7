"""The history loaded from raw archives, and a month that must not be loaded."""

import datetime
import io
import os
import zipfile

import pytest

from cadastra.plans import jobs
from cadastra.plans.archived import load_archives, table_rows
from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import ESTABLISHMENT_FIELDS


def _branches(*branches, encoding="iso-8859-1"):
    """Delivery text of made-up active branches (order number, e-mail)."""
    lines = []
    for order, email in branches:
        row = {"cnpj_basico": "10000000", "cnpj_ordem": order, "cnpj_dv": "00", "situacao_cadastral": "02", "correio_eletronico": email}
        lines.append(";".join(f'"{row.get(f, "")}"' for f in ESTABLISHMENT_FIELDS))
    return "\n".join([*lines, ""]).encode(encoding)


def _zip(member, data):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(member, data)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    rows = []

    def deliver(month, day, encoding, establishments, whole=True):
        files = {f"Estabelecimentos{i}.zip": _zip("A.ESTABELE", data) for i, data in enumerate(establishments)}
        if whole:
            files |= {
                "Empresas0.zip": _zip("A.EMPRECSV", '"10000000";"PÃO";"2062";"";"";"01";""\n'.encode(encoding)),
                "Cnaes.zip": _zip("A.CNAECSV", b'"1";"um"\n'),
                "Municipios.zip": _zip("A.MUNICCSV", b'"1";"X"\n'),
                "Socios0.zip": b"<html>",
            }
        # The members are stored as they are, so this breaks a checksum.
        files = {name: data.replace(b"intact@x", b"broken@x") for name, data in files.items()}
        rows.extend((n, month, datetime.datetime(2025, 6, day), encoding, data) for n, data in files.items())

    deliver("2025-02", 1, "ISO-8859-1", [_branches(("0001", "a@x")), _branches(("0002", "b@x"))])
    deliver("2025-03", 2, "UTF-8", [_branches(("0001", "é@x"), encoding="utf-8") + _branches(("0002", "é@x"))])
    deliver("2025-02", 3, "ISO-8859-1", [_branches(("0001", "new@x"), ("0003", "c@x"))], whole=False)
    deliver("2025-04", 4, "ISO-8859-1", [_branches(("0001", "a@x")), _branches(("0002", "intact@x"))])
    deliver("2025-05", 5, "ISO-8859-1", [_branches(("0001", "a@x"))])
    return spark.createDataFrame(
        rows, "nome string, data_referencia string, publicado_em timestamp, codificacao string, conteudo binary"
    )


def test_history_stops_at_the_damaged_delivery_and_a_rerun_adds_nothing(spark, archives, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for run in ("first", "second"):
        assert load_archives(wh, archives, os.path.join(scratch, run)) == ["2025-02", "2025-03", "2025-02"]
        leads = sorted((r.data_referencia, r.cnpj[8:12], r.email, r.razao_social) for r in wh.read("leads").collect())
        assert leads == [
            ("2025-02", "0001", "a@x", "PÃO"),
            ("2025-02", "0002", "b@x", "PÃO"),
            ("2025-02", "0003", "c@x", "PÃO"),
            ("2025-03", "0001", "é@x", "PÃO"),
        ]


def test_broken_keys_leave_every_table_as_it_stood(spark, small, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    deliveries = spark.read.parquet(os.path.join(small, "remessas.parquet"))
    first = deliveries.where("data_referencia = '2025-02' AND day(publicado_em) = 14")
    assert load_archives(wh, first, os.path.join(scratch, "a")) == ["2025-02"]
    before, after = table_rows(wh), jobs.failed_month_load(spark, small)
    assert before.count() > 0
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
