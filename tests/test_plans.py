"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from pyspark.sql import functions as F

from cadastra.operators.history import lead_history
from cadastra.plans import jobs, pipeline
from cadastra.plans.warehouse import Warehouse
from cadastra.sources.registry import read_table


def _executed(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.write.format("noop").mode("overwrite").save()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_history_scans_each_large_table_once(spark, small):
    tables = [read_table(spark, small, n) for n in ("estabelecimentos", "empresas", "cnaes", "municipios")]
    plan = _executed(lead_history(*tables))
    assert len(re.findall(r"estabelecimentos\.parquet", plan)) == 1
    assert len(re.findall(r"empresas\.parquet", plan)) == 1


def test_lookups_are_broadcast_and_filters_reach_the_scan(spark, small):
    plan = _executed(jobs.lead_build(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "EqualTo(situacao_cadastral,02)" in plan


def test_point_lookup_on_stored_history_prunes(spark, small, scratch):
    est, emp, cn, mu = (read_table(spark, small, n) for n in ("estabelecimentos", "empresas", "cnaes", "municipios"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    pipeline.bulk_backfill(wh, est, emp, cn, mu, ["2024-07", "2024-08"])
    h = wh.read("leads")
    key = h.where("data_referencia = '2024-08'").select(F.min("cnpj")).first()[0]
    plan = _executed(h.where((F.col("cnpj") == key) & (F.col("data_referencia") == "2024-08")))
    assert "PartitionFilters: [isnotnull(data_referencia" in plan
    assert f"EqualTo(cnpj,{key})" in plan


def test_point_lookup_equals_the_filtered_history_and_reaches_the_scans(spark, small):
    from collections import Counter

    full = jobs.history(spark, small)
    ids = [r.cnpj for r in full.select("cnpj").distinct().orderBy("cnpj").limit(3).collect()]
    for c in ids + ["00000000000000", ""]:
        got = Counter(tuple(r) for r in jobs.lead_history_by_cnpj(spark, small, c).collect())
        assert got == Counter(tuple(r) for r in full.where(F.col("cnpj") == c).collect())
    plan = _executed(jobs.lead_by_cnpj(spark, small, ids[0], month="2024-12"))
    basico = re.findall(r"In\(cnpj_basico, \[[^\]]*\]\)", plan)
    assert len(basico) >= 2, "the prefix list should reach the establishment and the company scans"
    assert all(ids[0][:8] in found for found in basico)
