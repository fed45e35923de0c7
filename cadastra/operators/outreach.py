"""Leads seen through what they do and whom they reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.columns import cnpj
from cadastra.operators.common import bounded_broadcast, materialize
from cadastra.operators.components import connected_components

ROOT_LENGTH = 8


def activity_directory(rows: DataFrame, dim_cnae: DataFrame) -> DataFrame:
    """Every activity of every lead: ``cnpj, cnae, principal, cnae_descricao``, one row per (cnpj, cnae).

    ``rows`` are one month's active establishment rows.  Secondary activities
    are a list separated by commas; NULL and empty codes are none.  Of several
    main codes, the largest is the lead's.
    """
    codes = F.concat(
        F.array(F.struct(F.col("cnae_fiscal_principal").alias("cnae"), F.lit(True).alias("_lead"))),
        F.transform(
            F.coalesce(F.split("cnae_fiscal_secundaria", ","), F.array().cast("array<string>")),
            lambda code: F.struct(code.alias("cnae"), F.lit(False).alias("_lead")),
        ),
    )
    each = (
        rows.select(cnpj().alias("cnpj"), F.explode(codes).alias("c"))
        .where(F.col("c.cnae") != "")
        .groupBy("cnpj", F.col("c.cnae").alias("cnae"))
        .agg(F.max("c._lead").alias("_lead"))
    )
    main = F.max(F.when(F.col("_lead"), F.col("cnae"))).over(Window.partitionBy("cnpj"))
    stored = dim_cnae.select(F.col("codigo").alias("cnae"), F.col("descricao").alias("cnae_descricao"))
    return (
        each.withColumn("principal", F.coalesce(F.col("cnae") == main, F.lit(False)))
        .join(bounded_broadcast(stored), "cnae", "left")
        .select("cnpj", "cnae", "principal", "cnae_descricao")
    )


def contact_groups(leads: DataFrame) -> DataFrame:
    """Leads that share a company root, e-mail or phone, directly or over others.

    Output ``cnpj, grupo, leads, empresas``: the group's smallest cnpj, its
    leads and its distinct company roots.  Every lead is linked to the smallest
    cnpj with the same value, so a value that very many leads share gives one
    link each and is aggregated before it is shuffled.
    """
    leads = materialize(leads.select("cnpj", F.substring("cnpj", 1, ROOT_LENGTH).alias("_raiz"), "email", "telefone"))
    links = None
    for column in ("_raiz", "email", "telefone"):
        values = leads.select(F.col("cnpj").alias("a"), F.col(column).alias("valor")).where("valor IS NOT NULL")
        found = values.join(values.groupBy("valor").agg(F.min("a").alias("b")), "valor").select("a", "b")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).withColumnRenamed("id", "cnpj")
    rows = leads.join(groups, "cnpj", "left").select("cnpj", "_raiz", F.coalesce("component", "cnpj").alias("grupo"))
    sizes = rows.groupBy("grupo").agg(F.count("cnpj").alias("leads"), F.countDistinct("_raiz").alias("empresas"))
    return rows.join(sizes, "grupo").select("cnpj", "grupo", "leads", "empresas")
