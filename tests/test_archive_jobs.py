"""Archive jobs over the landed archives, against Python's own ZIP reader."""

import io
import posixpath
import zipfile
from collections import Counter

import pytest

from cadastra.plans import jobs
from cadastra.sources.registry import read_table


def _escapes(name: str) -> bool:
    """A member path that would not stay inside its month folder."""
    if name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        return True
    joined = posixpath.normpath(posixpath.join("/mes", name.replace("\\", "/")))
    return not joined.startswith("/mes/") or ".." in name.replace("\\", "/").split("/")


def _outcomes(spark, folder, months=None) -> Counter:
    rows = Counter()
    for r in read_table(spark, folder, "pacotes").collect():
        if months is not None and r.data_referencia not in months:
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(r.conteudo))
        except zipfile.BadZipFile:
            rows[(r.nome, r.data_referencia, None, None, "bad_zip")] += 1
            continue
        for info in archive.infolist():
            status = "refused" if _escapes(info.filename) else "ok"
            rows[(r.nome, r.data_referencia, info.filename, info.file_size, status)] += 1
    return rows


@pytest.fixture(scope="module")
def expected(spark, small):
    return _outcomes(spark, small)


def test_expand_archives_matches_python_reader(spark, small, expected):
    got = jobs.expand_archives(spark, small)
    assert got.columns == ["arquivo", "data_referencia", "membro", "bytes", "status"]
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_bad_archives_are_those_python_cannot_open(spark, small, expected):
    want = Counter((a, m, s) for (a, m, member, _, s) in expected.elements() if member is None)
    assert Counter(tuple(r) for r in jobs.bad_archives(spark, small).collect()) == want


def test_expansion_summary_counts_outcomes(spark, small, expected):
    got = {r.data_referencia: r for r in jobs.archive_expansion_summary(spark, small).collect()}
    for month in {m for (_, m, _, _, _) in expected}:
        rows = [k for k in expected.elements() if k[1] == month]
        row = got[month]
        assert row.arquivos_expandidos == len({a for (a, _, member, _, _) in rows if member is not None})
        assert row.arquivos_com_falha == len({a for (a, _, member, _, _) in rows if member is None})
        assert row.membros_gravados == sum(1 for k in rows if k[4] == "ok")
        assert row.membros_recusados == sum(1 for k in rows if k[4] == "refused")
        assert row.falhas == 0


def test_delivery_ingest_stages_every_kept_establishment_record(spark, small):
    staged = jobs.delivery_ingest(spark, small)
    scanned = jobs.scan_establishments(spark, small).select(*staged.columns)
    assert len(staged.columns) == 12
    assert Counter(tuple(r) for r in staged.collect()) == Counter(tuple(r) for r in scanned.collect())
