"""How long establishments of each line of business stay active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.columns import cnpj
from cadastra.schemas import ESTABLISHMENT_KEY

MONTH = "data_referencia"


def existing_date(text: str) -> Column:
    """The date that a text in the form YYYYMMDD names; NULL for other texts and days that do not exist."""
    return F.when(F.col(text).rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(F.col(text), F.lit("yyyyMMdd")).cast("date"))


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def life_table(active: DataFrame, months: list[str]) -> DataFrame:
    """Leads at risk, leads that vanish, and the share that survives, by division and age in years.

    ``active`` holds the active establishment rows of each month's first
    publication, and ``months`` are those of the history.  A lead is at risk in
    a month whose next calendar month is in the history too, and leaves if it
    has no row there.  Leads without a known start, or with one after the month,
    do not count.  ``sobrevivencia`` turns the monthly shares into yearly ones
    and multiplies them up to each age.
    """
    leads = active.where(F.col(MONTH).isin(months)).groupBy(MONTH, *ESTABLISHMENT_KEY).agg(
        F.max("cnae_fiscal_principal").alias("cnae"), F.min(existing_date("data_inicio_atividade")).alias("inicio"))
    month = _months(F.to_date(F.concat(F.col(MONTH), F.lit("-01"))))
    number = [int(m[:4]) * 12 + int(m[5:7]) for m in months]
    followed = [n for n in number if n + 1 in number]
    own = leads.select(cnpj().alias("cnpj"), month.alias("mes"), F.substring("cnae", 1, 2).alias("divisao"), "inicio")
    following = F.lead("mes").over(Window.partitionBy("cnpj").orderBy("mes"))
    at_risk = own.withColumn("sai", ~following.eqNullSafe(F.col("mes") + 1)).where(
        F.col("mes").isin(followed) & (_months(F.col("inicio")) <= F.col("mes")))
    age = F.floor((F.col("mes") - _months(F.col("inicio"))) / 12).cast("int")
    table = at_risk.groupBy("divisao", age.alias("idade")).agg(F.count("*").alias("em_risco"), F.count_if("sai").alias("saidas"))
    # A division has one row for each age.
    so_far = Window.partitionBy("divisao").orderBy("idade").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("sobrevivencia", F.product(F.pow(1 - F.col("saidas") / F.col("em_risco"), F.lit(12))).over(so_far))
