"""Merging small files changes no row, disturbs no reader and keeps storage bounded."""

import os
import threading
from collections import Counter

from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import DIM_CNAE_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA, LEAD_SCHEMA


def _leads(spark, *keys):
    return spark.createDataFrame([tuple({"cnpj": c, "data_referencia": m}.get(x) for x in HISTORY_COLUMNS) for c, m in keys], HISTORY_SCHEMA)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _files(wh):
    return {(r.tabela, r.data_referencia): (r.linhas, r.arquivos) for r in wh.contents().collect()}


def test_merging_keeps_every_row_and_reader(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    for i in range(4):
        wh.append("leads", _leads(spark, (str(i), "2024-01"), (str(i), "2024-02"), ("same", "2024-02")))
        wh.append("dim_cnae", spark.createDataFrame([(str(i), "x")], DIM_CNAE_SCHEMA))
    wh.replace_month("2024-03", _leads(spark, ("a", "")).drop("data_referencia"))
    wh.append("leads", _leads(spark, ("b", "2024-03")))
    before, reader, lookup = _files(wh), wh.read("leads"), wh.read("dim_cnae")
    leads, codes = _rows(wh.read("leads")), _rows(wh.read("dim_cnae"))
    assert before["leads", "2024-02"] == (8, 4) and before["dim_cnae", None] == (4, 4) and before["leads", "2024-03"] == (2, 2)

    wh.merge_files()
    after = _files(wh)
    assert {k: v[0] for k, v in after.items()} == {k: v[0] for k, v in before.items()}
    assert all(files <= 1 for _, files in after.values())
    assert _rows(wh.read("leads")) == leads == _rows(reader)
    assert _rows(wh.read("dim_cnae")) == codes == _rows(lookup)
    months = wh.replaced_months()
    wh.merge_files()  # nothing left to do
    assert wh.replaced_months() == months and _files(wh) == after

    # Later appends go to the merged files' folders, seen by every other process.
    wh.append("leads", _leads(spark, ("new", "2024-01")))
    wh.append("dim_cnae", spark.createDataFrame([("new", "x")], DIM_CNAE_SCHEMA))
    other = Warehouse(spark, wh.root)
    assert other.read("leads").count() == sum(leads.values()) + 1 and other.read("dim_cnae").count() == 5


def test_files_stay_apart_when_they_are_large(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    for i in range(3):
        wh.append("leads", _leads(spark, (str(i), "2024-01")))
    wh.merge_files(file_bytes=1)
    assert _files(wh)["leads", "2024-01"] == (3, 3) and not wh.replaced_months()


def test_replaced_tables_keep_one_older_version(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    for name in "abcd":
        reader = wh.read("leads_current")
        wh.replace("leads_current", spark.createDataFrame([(name,) * len(LEAD_SCHEMA)], LEAD_SCHEMA))
        reader.collect()  # the version that a running reader holds is still there
    folders = [f for f in os.listdir(os.path.join(wh.root, "leads_current")) if f.startswith("v-")]
    assert len(folders) == 2


def test_months_are_merged_side_by_side(spark, scratch, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    for i in range(2):
        wh.append("leads", _leads(spark, (str(i), "2024-01"), (str(i), "2024-02")))
    leads, both, replace = _rows(wh.read("leads")), threading.Barrier(2, timeout=60), wh.replace_month

    def replace_when_both_have_begun(*args):
        both.wait()
        replace(*args)

    monkeypatch.setattr(wh, "replace_month", replace_when_both_have_begun)
    wh.merge_files()
    assert _rows(wh.read("leads")) == leads and set(wh.replaced_months()) == {"2024-01", "2024-02"}
