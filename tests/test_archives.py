"""Archive expansion against Python's own ZIP reader."""

import io
import os
import zipfile
from cadastra.sources.archives import is_unsafe_member

# Made-up archive contents for the test.
GOOD = {"A.CNAECSV": b'"1";"um"\n', "sub/B.CNAECSV": b'"2";"dois"\n'}


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    rows = [
        ("good.zip", "2025-01", _zip(GOOD)),
        ("Escape.ZIP", "2025-01", _zip({"../../fora.txt": b"x", "/abs.txt": b"y", "ok.txt": b"z"})),
        ("page.zip", "2025-01", b"<html>503</html>"),
        ("empty.zip", "2025-01", b""),
    ]
    return spark.createDataFrame(rows, "nome string, data_referencia string, conteudo binary")


def test_unsafe_member_names():
    assert is_unsafe_member("../x") and is_unsafe_member("a/../../x") and is_unsafe_member("/etc/x")
    assert is_unsafe_member("C:\\x") and not is_unsafe_member("a/b.txt") and not is_unsafe_member("a..b")


def test_file_based_expansion_matches_inline(spark, scratch):
    from cadastra.sources.archives import expand_archive_files, expand_archive_rows

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = []
    for r in _archives(spark).collect():
        path = os.path.join(landing, r.nome)
        with open(path, "wb") as f:
            f.write(bytes(r.conteudo))
        rows.append((path, r.nome, r.data_referencia))
    files = spark.createDataFrame(rows, "path string, nome string, data_referencia string")
    by_path = sorted(map(tuple, expand_archive_files(files, os.path.join(scratch, "a"), partitions=2).collect()))
    inline = sorted(map(tuple, expand_archive_rows(_archives(spark), os.path.join(scratch, "b")).collect()))
    assert by_path == inline


def test_members_are_dealt_to_tasks_by_size(spark, monkeypatch):
    from cadastra.sources import archives

    # Made-up archives: twenty with a small member each, and one with four large ones.
    small = [(f"{i}.zip", "2025-01", _zip({"a.txt": b"a" * i})) for i in range(20)]
    large = [("large.zip", "2025-01", _zip({f"{i}.txt": bytes([i]) * 1_000 for i in range(4)}))]
    monkeypatch.setattr(archives, "TASK_BYTES", 1_000)

    def tasks(rows):
        given = spark.createDataFrame(rows, "_nome string, _mes string, _conteudo binary")
        dealt = archives.deal_members(given).selectExpr("_nome", "_membros", "spark_partition_id() AS task").collect()
        return len({r.task for r in dealt}), sorted((r._nome, m) for r in dealt for m in r._membros)

    assert tasks(small) == (20, sorted((name, 0) for name, _, _ in small))
    assert tasks(large) == (4, [("large.zip", i) for i in range(4)])
    assert archives.members_by_task(b"<html>") is None and archives.members_by_task(_zip({})) == [[]]
