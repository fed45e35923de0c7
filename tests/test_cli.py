"""Command line: repeated commands leave the warehouse unchanged."""

import os

from cadastra.__main__ import main
from cadastra.plans.warehouse import Warehouse


def _rows(wh, table):
    return sorted(map(str, wh.read(table).collect()))


def test_load_and_full_are_repeatable(spark, small, scratch):
    root = os.path.join(scratch, "wh")
    assert main(["setup", "--registry", small, "--warehouse", root]) == 0
    assert main(["load", "--registry", small, "--warehouse", root, "--as-of", "2024-12-20T00:00:00Z"]) == 0
    wh = Warehouse(spark, root)
    months = {r[0] for r in wh.read("leads").select("data_referencia").distinct().collect()}
    assert months == {"2024-12"}
    assert main(["full", "--registry", small, "--warehouse", root, "--as-of", "2025-01-20T12:00:00Z"]) == 0
    state = {t: _rows(wh, t) for t in ("leads", "dim_cnae", "leads_current")}
    assert {r[0] for r in wh.read("leads").select("data_referencia").distinct().collect()} == {"2024-12", "2025-01"}
    assert main(["full", "--registry", small, "--warehouse", root, "--as-of", "2025-01-20T12:00:00Z"]) == 0
    assert {t: _rows(wh, t) for t in state} == state
    assert os.path.isdir(os.path.join(root, "extracted", "2025-01"))


def test_search_prints_the_pages_of_the_stored_history(spark, small, scratch, capsys):
    import json

    from cadastra.operators import search

    root = os.path.join(scratch, "wh")
    assert main(["load", "--registry", small, "--warehouse", root, "--as-of", "2024-12-20T00:00:00Z"]) == 0
    history = Warehouse(spark, root).read("leads")

    def printed(*argv):
        capsys.readouterr()
        assert main(["search", "--warehouse", root, *argv]) == 0
        return [tuple(json.loads(line).values()) for line in capsys.readouterr().out.splitlines()]

    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert printed("--month", "2024-12", "--uf", "SP", "--limit", "7") == rows(search.by_uf(history, "SP", "2024-12", 7))
    first = printed("--limit", "3")
    assert first == rows(search.list_leads(history, 3))
    nxt = printed("--limit", "3", "--after", f"{first[-1][0]},{first[-1][-1]}")
    assert nxt == rows(search.list_leads(history, 3, 3))
    assert printed("--cnpj", first[0][0], "--month", "2024-12") == rows(search.get_lead(history, first[0][0], "2024-12"))


def test_search_rejects_bad_requests(spark, scratch):
    import pytest

    root = os.path.join(scratch, "absent")
    with pytest.raises(SystemExit):
        main(["search", "--warehouse", root, "--limit", "3"])
    Warehouse(spark, root).setup()
    for argv in (["--limit", "0"], ["--offset", "-1"], ["--month", "2024-12"], ["--month", "2024-12", "--uf", "SP", "--cnae", "1"]):
        with pytest.raises(SystemExit):
            main(["search", "--warehouse", root, *argv])
    assert main(["search", "--warehouse", root, "--month", "2024-12", "--uf", "SP"]) == 0
    with pytest.raises(SystemExit):
        main(["load", "--warehouse", root])
