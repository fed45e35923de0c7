"""Insert-only lookups: activity codes (``dim_cnae``) and municipalities (``dim_municipio``).

Deliveries load oldest first.  A load adds the codes not yet present, with the
delivery's text; a stored text never changes.  A NULL code is dropped unless
the lookup is still empty, where it would break the key; a new code twice in
one delivery breaks the key too, and a loader stops at such a month.

The whole sequence of loads is expressed at once: a code's stored row is its
text in the first month that holds it, and the lookup "after month M" is the
set of codes first seen at or before M.  One small aggregation replaces a
chain of per-month appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.common import NO_MONTH, bounded_broadcast, stop_at_first_bad

def _in_months(lookup: DataFrame, months: DataFrame | list[str] | None) -> DataFrame:
    if months is None:
        return lookup
    if isinstance(months, list):
        return lookup.where(F.col("data_referencia").isin(months))
    return lookup.join(F.broadcast(months.select("data_referencia").distinct()), "data_referencia", "left_semi")


def dimension_violations(lookup: DataFrame, months: DataFrame | list[str] | None = None) -> DataFrame:
    """Keys that would break a lookup's primary key, per delivery month.

    Output ``(data_referencia, chave, linhas)``: a code new in that month that
    occurs in two or more of its rows, or a NULL code while the lookup is
    still empty; ``linhas`` counts the month's rows carrying that key.
    """
    rows = _in_months(lookup, months)
    per_code = rows.groupBy("data_referencia", "codigo").agg(F.count(F.lit(1)).alias("linhas"))
    first = (
        per_code.where(F.col("codigo").isNotNull())
        .groupBy("codigo")
        .agg(F.min("data_referencia").alias("desde"))
    )
    first_load = first.select(F.min("desde")).scalar()
    repeated_new = (
        per_code.where(F.col("linhas") > 1)
        .join(first, "codigo")
        .where(F.col("desde") == F.col("data_referencia"))
        .select("data_referencia", F.col("codigo").alias("chave"), "linhas")
    )
    null_while_empty = per_code.where(
        F.col("codigo").isNull() & (F.col("data_referencia") <= F.coalesce(first_load, F.lit(NO_MONTH)))
    ).select("data_referencia", F.col("codigo").alias("chave"), "linhas")
    return repeated_new.unionByName(null_while_empty)


def _before_violation(rows: DataFrame, lookup: DataFrame, months) -> DataFrame:
    flags = (
        _in_months(lookup, months)
        .select("data_referencia", F.lit(False).alias("_bad"))
        .unionByName(dimension_violations(lookup, months).select("data_referencia", F.lit(True).alias("_bad")))
    )
    return stop_at_first_bad(rows, flags)


def first_seen(
    lookup: DataFrame,
    text: str,
    months: DataFrame | list[str] | None = None,
    stop_at_violation: bool = True,
) -> DataFrame:
    """Stored lookup rows after loading ``months`` oldest first.

    Output ``(codigo, <text>, desde)`` where ``desde`` is the month that added
    the code.  With ``stop_at_violation`` the loads stop before the first month
    whose keys would break the lookup, as a loader does.
    """
    rows = _in_months(lookup, months)
    if stop_at_violation:
        rows = _before_violation(rows, lookup, months)
    return (
        rows.where(F.col("codigo").isNotNull())
        .groupBy("codigo")
        .agg(F.min_by(F.col(text), F.col("data_referencia")).alias(text), F.min("data_referencia").alias("desde"))
    )


def as_of(stored: DataFrame, month: str, text: str) -> DataFrame:
    """The lookup ``(codigo, <text>)`` as it stands after loading ``month``."""
    return stored.where(F.col("desde") <= F.lit(month)).select("codigo", text)


def new_codes(stored: DataFrame, text: str, table: str) -> DataFrame:
    """Codes each month's load adds: ``(tabela, data_referencia, codigo, descricao)``."""
    return stored.select(
        F.lit(table).alias("tabela"),
        F.col("desde").alias("data_referencia"),
        "codigo",
        F.col(text).alias("descricao"),
    )


def description_drift(lookup: DataFrame, text: str, months: DataFrame | list[str] | None = None) -> DataFrame:
    """Delivered rows whose code is already stored (from that month or earlier) with another text.

    Output ``(codigo, data_referencia, armazenada, entregue)``; texts compare
    exactly, case and spaces included.  Months the loads never reach (at or
    after a key violation) are not reported.
    """
    rows = _before_violation(_in_months(lookup, months), lookup, months)
    stored = first_seen(lookup, text, months).select("codigo", F.col(text).alias("armazenada"), "desde")
    return (
        rows.join(bounded_broadcast(stored), "codigo")
        .where((F.col("desde") <= F.col("data_referencia")) & ~F.col(text).eqNullSafe(F.col("armazenada")))
        .select("codigo", "data_referencia", "armazenada", F.col(text).alias("entregue"))
    )
