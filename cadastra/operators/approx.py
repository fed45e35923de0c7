"""Estimates and samples that stay cheap on very large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.columns import active

MONTH = "data_referencia"


def distinct_companies_by_uf(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct company roots (first 8 characters of cnpj) per (month, state).

    HyperLogLog++ sketches merge map-side, so the shuffle carries one sketch
    per group and task; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return history.groupBy(MONTH, "uf").agg(
        F.approx_count_distinct(F.substring("cnpj", 1, 8), rsd).cast("double").alias("empresas_estimadas")
    )


def top_municipios(establishments: DataFrame, k: int = 20) -> DataFrame:
    """Each month's ``k`` municipality codes with the most active rows (NULL is its own code).

    Codes are a small fixed domain, so per-(month, code) counts reduce to a
    few thousand rows after map-side combining, however skewed the codes are;
    the counts are exact, so they are within any estimate tolerance.
    """
    counts = establishments.where(active()).groupBy(MONTH, "municipio").agg(F.count(F.lit(1)).alias("linhas"))
    w = Window.partitionBy(MONTH).orderBy(F.col("linhas").desc(), F.col("municipio").asc_nulls_first())
    return (
        counts.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= k)
        .select(MONTH, "municipio", F.col("linhas").cast("double").alias("linhas_estimadas"))
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the sample is the
    same for a seed whatever the partitioning, and it needs no shuffle.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))
