"""Staged registry deliveries stored as Parquet tables.

Each table carries the delivery month (``data_referencia``) and, for the two
large families, the publication instant (``publicado_em``).  A month can be
published more than once; the loaders use a month's first publication unless
told otherwise.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.common import bounded_broadcast

REGISTRY_TABLES = ("estabelecimentos", "empresas", "cnaes", "municipios", "pacotes", "listagens", "arquivos")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def publication_list(df: DataFrame, month: str | None = None) -> list[tuple[str, int]]:
    """Distinct (month, publication instant) pairs, sorted; one narrow scan.

    Instants are microseconds since 1970: a Python date and time would depend
    on the driver's time zone, where an hour may occur twice.

    The list has one entry per delivery, so it is safe on the driver and
    turns later month and publication choices into literal filters that
    reach the Parquet scan instead of subplans that scan the table again.
    """
    if month is not None:
        df = df.where(F.col("data_referencia") == F.lit(month))
    rows = df.select("data_referencia", F.unix_micros("publicado_em")).distinct().collect()
    return sorted((r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None)


def _publication_filter(pairs: list[tuple[str, int]]):
    if not pairs:
        return F.lit(False)
    cond = None
    for month, instant in pairs:
        one = (F.col("data_referencia") == F.lit(month)) & (F.col("publicado_em") == F.timestamp_micros(F.lit(instant)))
        cond = one if cond is None else cond | one
    return cond


def first_publication(df: DataFrame, month: str | None = None, publications: list | None = None) -> DataFrame:
    """Rows of each month's earliest publication (or of ``month`` only).

    The earliest instant per month comes from the short delivery list (pass
    ``publications`` to reuse one already read) and is applied as a literal
    filter, pushed down to the scan.
    """
    firsts: dict[str, int] = {}
    pairs = publications if publications is not None else publication_list(df, month)
    for m, instant in pairs:
        if month is not None and m != month:
            continue
        firsts.setdefault(m, instant)
    return df.where(_publication_filter(sorted(firsts.items())))


def later_publications(df: DataFrame, month: str) -> DataFrame:
    """Rows of ``month`` published after its first publication (republications)."""
    rows = df.where(F.col("data_referencia") == F.lit(month))
    firsts = rows.groupBy("data_referencia").agg(F.min("publicado_em").alias("primeira"))
    return (
        rows.join(F.broadcast(firsts), "data_referencia")
        .where(F.col("publicado_em") > F.col("primeira"))
        .select(*rows.columns)
    )


def latest_versions(df: DataFrame, month: str, key: list[str]) -> DataFrame:
    """Rows of ``month`` that are in the latest of its publications holding their ``key`` (NULLs are equal).

    Later publications repeat a small part of a month.  Only their keys are
    gathered and looked up, so the first publication is not shuffled as long
    as they are few enough to broadcast.
    """
    rows = df.where(F.col("data_referencia") == month)
    published = publication_list(df, month)
    if len(published) < 2:
        return rows
    last = rows.where(F.col("publicado_em") > F.timestamp_micros(F.lit(published[0][1]))).groupBy(
        *(F.col(c).alias(f"_{c}") for c in key)).agg(F.max("publicado_em").alias("_last"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    joined = rows.join(bounded_broadcast(last), same, "left")
    return joined.where(F.col("_last").isNull() | (F.col("publicado_em") == F.col("_last"))).select(*rows.columns)


def versions_in_force(df: DataFrame, key: list[str], states: DataFrame) -> DataFrame:
    """Rows of ``df`` for each state of their month in which they hold, with the columns of ``states``.

    ``states`` (``data_referencia, de``, in microseconds) has a row for each
    publication.  A row holds from its own publication until another one has
    the same ``key`` (NULLs are equal).  As above, only the keys of later
    publications are gathered.
    """
    firsts: dict[str, int] = {}
    for month, instant in publication_list(df):
        firsts.setdefault(month, instant)
    later = df.where(~_publication_filter(sorted(firsts.items())))
    names = ["data_referencia", *key]
    again = later.groupBy(*(F.col(c).alias(f"_{c}") for c in names)).agg(F.collect_set(F.unix_micros("publicado_em")).alias("_again"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names))
    own = F.unix_micros("publicado_em")
    until = F.array_min(F.filter("_again", lambda at: at > own))
    held = df.join(bounded_broadcast(again), same, "left").select(*df.columns, own.alias("_from"), until.alias("_until"))
    holds = (F.col("de") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("de") < F.col("_until")))
    return held.join(F.broadcast(states), "data_referencia").where(holds).drop("_from", "_until")
