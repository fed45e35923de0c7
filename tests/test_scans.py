"""Archive scans and line checks against Python's own ZIP and CSV readers."""

import csv
import io
import os
import zipfile
from collections import Counter

import pytest

from cadastra.plans import jobs

FIELDS = {".ESTABELE": 30, ".EMPRECSV": 7, ".CNAECSV": 2, ".MUNICCSV": 2}
JOB = {
    ".ESTABELE": "scan_establishments",
    ".EMPRECSV": "scan_companies",
    ".CNAECSV": "scan_cnaes",
    ".MUNICCSV": "scan_municipios",
}


def _members(spark, folder):
    for r in spark.read.parquet(os.path.join(folder, "pacotes.parquet")).collect():
        try:
            archive = zipfile.ZipFile(io.BytesIO(r.conteudo))
        except zipfile.BadZipFile:
            continue
        for info in archive.infolist():
            yield r.nome, info.filename, archive.read(info)


@pytest.fixture(scope="module")
def expected(spark, small):
    out = {suffix: Counter() for suffix in FIELDS}
    for arquivo, membro, data in _members(spark, small):
        for suffix, n in FIELDS.items():
            if membro.upper().endswith(suffix):
                text = io.StringIO(data.decode("latin-1"), newline="")
                for rec in csv.reader(text, delimiter=";", quotechar='"', doublequote=True):
                    if len(rec) == n:
                        out[suffix][tuple(None if v == "" else v for v in rec) + (arquivo, membro)] += 1
    return out


@pytest.mark.parametrize("suffix", sorted(FIELDS))
def test_scan_matches_python_reader(spark, small, expected, suffix):
    got = Counter(tuple(r) for r in getattr(jobs, JOB[suffix])(spark, small).collect())
    assert got == expected[suffix]


def test_encoding_rejects_match_byte_lines(spark, small):
    want = {}
    for arquivo, membro, data in _members(spark, small):
        lines = data.split(b"\n")
        if lines and lines[-1] == b"":
            lines = lines[:-1]
        bad = 0
        for line in lines:
            try:
                line.decode("utf-8")
            except UnicodeDecodeError:
                bad += 1
        want[(arquivo, membro)] = (len(lines), bad)
    got = {(r.arquivo, r.membro): (r.linhas, r.linhas_invalidas) for r in jobs.encoding_rejects(spark, small).collect()}
    assert got == want


def test_malformed_report_accounts_for_every_record(spark, small):
    report = {(r.arquivo, r.membro): r for r in jobs.malformed_row_report(spark, small).collect()}
    kept = Counter()
    for suffix, job in JOB.items():
        for r in getattr(jobs, job)(spark, small).collect():
            kept[(r.arquivo, r.membro)] += 1
    for key, n in kept.items():
        assert report[key].registros == n
    assert all(r.rejeitados >= 0 and r.linhas_rejeitadas >= r.rejeitados for r in report.values())
