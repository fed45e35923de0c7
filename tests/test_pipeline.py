"""Month loads: idempotence, insert-only history and lookups, failures that write nothing, resumption."""

import os

import pytest
from pyspark.sql import functions as F

from cadastra.operators.history import lead_history
from cadastra.plans import pipeline
from cadastra.plans.warehouse import Warehouse
from cadastra.sources.registry import first_publication, read_table


def _tables(spark, folder):
    return [read_table(spark, folder, n) for n in ("estabelecimentos", "empresas", "cnaes", "municipios")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is None, "" if x is None else str(x)) for x in t])


def _month(est, emp, cn, mu, month):
    def pick(df):
        return df.where(F.col("data_referencia") == month)

    return pick(first_publication(est)), pick(first_publication(emp)), pick(cn), pick(mu)


@pytest.fixture(scope="module")
def backfilled(spark, small):
    import tempfile

    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="cadastra-wh-"))
    pipeline.history_backfill(wh, est, emp, cn, mu)
    return wh


def test_sequential_bulk_and_declarative_histories_agree(spark, small, scratch, backfilled):
    est, emp, cn, mu = _tables(spark, small)
    bulk = Warehouse(spark, os.path.join(scratch, "bulk"))
    months = sorted(r[0] for r in est.select("data_referencia").distinct().collect())
    pipeline.bulk_backfill(bulk, est, emp, cn, mu, months)
    expected = _rows(backfilled.read("leads"))
    assert _rows(bulk.read("leads")) == expected
    assert _rows(lead_history(est, emp, cn, mu)) == expected
    for table in ("dim_cnae", "dim_municipio", "leads_current", "estabelecimentos_raw"):
        assert _rows(bulk.read(table)) == _rows(backfilled.read(table))


def test_history_keys_unique(backfilled):
    h = backfilled.read("leads")
    assert h.where(F.col("cnpj").isNull()).count() == 0
    assert h.groupBy("cnpj", "data_referencia").count().where("count > 1").count() == 0


def test_month_load_twice_changes_nothing(spark, small, scratch):
    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, os.path.join(scratch, "twice"))
    pipeline.bulk_backfill(wh, est, emp, cn, mu, ["2024-07", "2024-08"])
    pipeline.month_load(wh, *_month(est, emp, cn, mu, "2024-09"), "2024-09")
    state = {t: _rows(wh.read(t)) for t in ("leads", "leads_current", "dim_cnae", "dim_municipio")}
    pipeline.month_load(wh, *_month(est, emp, cn, mu, "2024-09"), "2024-09")
    assert {t: _rows(wh.read(t)) for t in state} == state


def test_reload_adds_only_unseen_keys_and_older_month_becomes_current(spark, small, scratch):
    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, os.path.join(scratch, "reload"))
    pipeline.bulk_backfill(wh, est, emp, cn, mu, ["2024-07", "2024-08"])
    before = _rows(wh.read("leads"))
    e, c, n, m = _month(est, emp, cn, mu, "2024-07")
    key = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
    active = e.where("situacao_cadastral = '02' AND cnpj_dv IS NOT NULL").orderBy(*key)
    two = active.select(*key).distinct().orderBy(*key).limit(2).collect()
    first = active.where((F.col("cnpj_basico") == two[0][0]) & (F.col("cnpj_ordem") == two[0][1]))
    changed = first.withColumn("correio_eletronico", F.lit("novo@example.test"))
    new = first.withColumn("cnpj_ordem", F.lit("9999"))
    kept = e.join(spark.createDataFrame([tuple(r) for r in two], "cnpj_basico string, cnpj_ordem string, cnpj_dv string"), key, "left_anti")
    pipeline.month_load(wh, kept.unionByName(changed).unionByName(new), c, n, m, "2024-07")
    after = _rows(wh.read("leads"))
    added = sorted(set(after) - set(before))
    assert len(added) == 1
    assert added[0][0] == two[0][0] + "9999" + two[0][2] and added[0][-1] == "2024-07"
    assert set(before) <= set(after)
    assert wh.read("leads_current").where(F.col("cnpj") == added[0][0]).count() == 1


def test_key_violation_writes_nothing(spark, small, scratch):
    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, os.path.join(scratch, "bad"))
    pipeline.bulk_backfill(wh, est, emp, cn, mu, ["2024-07"])
    state = {t: _rows(wh.read(t)) for t in ("leads", "leads_current", "estabelecimentos_raw", "dim_cnae")}
    e, c, n, m = _month(est, emp, cn, mu, "2024-08")
    broken = e.unionByName(e.where("situacao_cadastral = '02'").limit(1).withColumn("cnpj_dv", F.lit(None).cast("string")))
    with pytest.raises(pipeline.KeyViolationError):
        pipeline.month_load(wh, broken, c, n, m, "2024-08")
    repeated_code = n.unionByName(spark.createDataFrame([("7777777", "A", "2024-08"), ("7777777", "B", "2024-08")], n.schema))
    with pytest.raises(pipeline.KeyViolationError):
        pipeline.month_load(wh, e, c, repeated_code, m, "2024-08")
    assert {t: _rows(wh.read(t)) for t in state} == state


def test_empty_family_leaves_staging_untouched(spark, small, scratch):
    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, os.path.join(scratch, "empty"))
    pipeline.bulk_backfill(wh, est, emp, cn, mu, ["2024-07"])
    before = _rows(wh.read("empresas_raw"))
    e, c, n, m = _month(est, emp, cn, mu, "2024-08")
    with pytest.raises(pipeline.EmptyFamilyError):
        pipeline.month_load(wh, e, c.limit(0), n, m, "2024-08")
    assert _rows(wh.read("empresas_raw")) == before


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", [("2024-08", "lookups"), ("2024-09", "leads_current"), ("2024-10", "partial")])
def test_interrupted_backfill_resumes_to_the_same_tables(spark, small, scratch, backfilled, stop_at):
    est, emp, cn, mu = _tables(spark, small)
    wh = Warehouse(spark, os.path.join(scratch, "resume"))

    def hook(month, step):
        if (month, stop_at[1]) == stop_at:
            raise Stop()
        if stop_at[1] == "partial" and (month, step) == (stop_at[0], "leads_current"):
            half = wh.read("leads_current").orderBy("cnpj").limit(20).withColumn("data_referencia", F.lit(month))
            wh.append("leads", half)
            raise Stop()

    with pytest.raises(Stop):
        pipeline.history_backfill(wh, est, emp, cn, mu, on_step=hook)
    pipeline.history_backfill(wh, est, emp, cn, mu)
    for table in ("leads", "dim_cnae", "dim_municipio", "leads_current"):
        assert _rows(wh.read(table)) == _rows(backfilled.read(table))


def test_monthly_refresh_loads_the_archived_month(spark, small):
    from cadastra.operators.dimensions import as_of, first_seen
    from cadastra.operators.leads import build_leads
    from cadastra.plans import jobs

    loaded = jobs.monthly_refresh(spark, small)
    assert {r[0] for r in loaded.select("data_referencia").distinct().collect()} == {"2025-01"}
    est = jobs.scan_establishments(spark, small)
    emp = jobs.scan_companies(spark, small)
    cn = jobs.scan_cnaes(spark, small).withColumn("data_referencia", F.lit("2025-01"))
    mu = jobs.scan_municipios(spark, small).withColumn("data_referencia", F.lit("2025-01"))
    staged_cn, staged_mu = read_table(spark, small, "cnaes"), read_table(spark, small, "municipios")
    months = [r[0] for r in read_table(spark, small, "estabelecimentos").select("data_referencia").distinct().collect()]
    all_cn = staged_cn.where(F.col("data_referencia").isin(months)).select("codigo", "descricao", "data_referencia").unionByName(cn.select("codigo", "descricao", "data_referencia"))
    all_mu = staged_mu.where(F.col("data_referencia").isin(months)).select("codigo", "nome", "data_referencia").unionByName(mu.select("codigo", "nome", "data_referencia"))
    expected = build_leads(
        est, emp, as_of(first_seen(all_cn, "descricao"), "2025-01", "descricao"), as_of(first_seen(all_mu, "nome"), "2025-01", "nome")
    ).withColumn("data_referencia", F.lit("2025-01"))
    assert _rows(loaded) == _rows(expected)


def test_corrupt_needed_archive_stops_the_month(spark, small, scratch):
    from cadastra.plans import jobs

    pacotes = read_table(spark, small, "pacotes")
    # Made-up damage for the test: a second establishment archive that landed cut short.
    cut = (
        pacotes.where(F.col("nome") == "Estabelecimentos0.zip")
        .withColumn("nome", F.lit("Estabelecimentos1.zip"))
        .withColumn("conteudo", F.expr("substring(conteudo, 1, 64)"))
    )
    broken = pacotes.unionByName(cut)
    folder = os.path.join(scratch, "registro")
    broken.write.parquet(os.path.join(folder, "pacotes.parquet"))

    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    with pytest.raises(pipeline.IncompleteDeliveryError, match="Estabelecimentos1.zip"):
        jobs.ingest_month(spark, folder, wh, "2025-01", build=True)
    for table in ("leads", "leads_current", "dim_cnae", "dim_municipio"):
        assert wh.read(table).count() == 0

    jobs.ingest_month(spark, folder, wh, "2025-01", build=True, allow_partial=True)
    loaded = wh.read("leads")
    assert loaded.count() > 0
    first_archive = jobs.scan_establishments(spark, small).where(F.col("arquivo") == "Estabelecimentos0.zip")
    ids = first_archive.select(F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"))
    assert loaded.join(ids, "cnpj", "left_anti").count() == 0
