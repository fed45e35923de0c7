"""Streams: archives expanded once each across restarts, with the batch outcome rows."""

import io
import os
import zipfile
from cadastra.streaming.archives import run_until_idle


def _zip(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(name, data)
    return buf.getvalue()


def _landed(spark, folder, rows, part):
    import datetime

    df = spark.createDataFrame(
        [(n, "2025-01", datetime.datetime(2025, 1, 14, i), c) for i, (n, c) in enumerate(rows)],
        "nome string, data_referencia string, modificado_em timestamp, conteudo binary",
    )
    df.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_deliveries_in_many_files_and_any_order_give_the_batch_history(spark, small, scratch):
    from pyspark.sql import functions as F

    from cadastra.operators.history import lead_history
    from cadastra.plans.warehouse import Warehouse
    from cadastra.sources.registry import read_table
    from cadastra.streaming.snapshots import apply_landed, start_landing_stream

    landing = os.path.join(scratch, "registro")
    months = ["2024-07", "2024-08", "2024-10"]
    names = ("estabelecimentos", "empresas", "cnaes", "municipios")
    tables = {n: read_table(spark, small, n).where(F.col("data_referencia").isin(months)) for n in names}
    wh = Warehouse(spark, os.path.join(scratch, "wh"))

    def land(part, chosen):
        for name in names:
            df = tables[name].where(F.col("data_referencia").isin(chosen))
            half = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == (part + names.index(name)) % 2
            df.where(half).repartition(2).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))
        run_until_idle(start_landing_stream(spark, landing, wh, os.path.join(scratch, "ck"), 1))

    land(1, ["2024-08", "2024-10"])
    land(0, ["2024-07"])
    land(1, ["2024-07"])
    july = tables["estabelecimentos"].where("data_referencia = '2024-07'").select(F.max("publicado_em")).first()[0]
    assert apply_landed(wh, landing, july) == ["2024-07"]
    land(0, ["2024-08", "2024-10"])
    assert apply_landed(wh, landing) == ["2024-08", "2024-10", "2024-10"]
    assert apply_landed(wh, landing) == []
    got = wh.read("leads")
    assert got.groupBy("cnpj", "data_referencia").count().where("count > 1").count() == 0
    backfill = lead_history(*tables.values())
    assert backfill.exceptAll(got).count() == 0
    assert {r.data_referencia for r in got.exceptAll(backfill).collect()} <= {"2024-10"}


def test_landing_does_not_sort_whole_rows(spark, scratch):
    from cadastra.plans.warehouse import Warehouse
    from cadastra.streaming.snapshots import land

    own = spark.newSession()
    wh = Warehouse(own, os.path.join(scratch, "wh"))
    rows = [("empresas", f"2024-0{1 + i % 3}", str(i)) for i in range(30)]
    batch = own.createDataFrame(rows, "familia string, data_referencia string, cnpj_basico string").selectExpr("*", "timestamp'2024-01-01' publicado_em")
    land(wh, batch.coalesce(1), 0)
    runs = own._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    (written,) = [p for p in plans if f"{wh.root}/_entrada" in p and "FileScan" not in p and "Scan parquet" not in p]
    assert "Sort" not in written
    landed = own.read.parquet(f"{wh.root}/_entrada").select("familia", "data_referencia", "cnpj_basico")
    assert sorted(map(tuple, landed.collect())) == sorted(rows)
