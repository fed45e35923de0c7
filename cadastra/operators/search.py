"""Paged searches over the snapshot history.

Filters compare exactly (case, spaces and accents count).  Pages are ordered
by ``cnpj`` (then month, for the cross-month list) in binary string order,
so consecutive pages never lose or repeat a row.  Spark plans ``orderBy``
followed by ``offset``/``limit`` as a per-partition top-k and one merge
(``TakeOrderedAndProject``): no full sort of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.schemas import DEFAULT_PAGE_SIZE, HISTORY_COLUMNS, MAX_PAGE_SIZE

MONTH = "data_referencia"


def page_bounds(limit: int = DEFAULT_PAGE_SIZE, offset: int = 0) -> tuple[int, int]:
    """Validated page arguments: ``limit`` >= 1 (above the maximum it is capped), ``offset`` >= 0."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    return min(int(limit), MAX_PAGE_SIZE), int(offset)


def ordered_page(
    df: DataFrame, order: list[str], limit: int = DEFAULT_PAGE_SIZE, offset: int = 0, after: tuple | None = None
) -> DataFrame:
    """Skip ``offset`` rows in ``order`` and return the next ``limit`` (capped) rows.

    With ``after`` (the ``order`` values of the last row served), only rows
    strictly past it in ``order`` are paged.  The bound adds a plain
    ``>=`` on the first order column, which reaches the Parquet scan.
    """
    limit, offset = page_bounds(limit, offset)
    if after is not None:
        df = df.where(_past(order, after))
    ordered = df.orderBy(*[F.col(c).asc() for c in order])
    return (ordered.offset(offset) if offset else ordered).limit(limit)


def _past(order: list[str], after: tuple) -> Column:
    """Rows strictly after ``after`` in the lexicographic ``order``."""
    past = F.lit(False)
    for i in reversed(range(len(order))):
        tie = F.lit(True)
        for c, v in zip(order[:i], after[:i]):
            tie = tie & (F.col(c) == F.lit(v))
        past = past | (tie & (F.col(order[i]) > F.lit(after[i])))
    return (F.col(order[0]) >= F.lit(after[0])) & past


def _value(v: str | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _key(after: str | None) -> tuple | None:
    return None if after is None else (after,)


def most_frequent(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the most frequent non-NULL value of ``column``, smallest on ties."""
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .limit(1)
        .select(column)
    )
    return top.scalar()


def list_leads(
    history: DataFrame, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0, after: tuple[str, str] | None = None
) -> DataFrame:
    """A page of the whole history across months, by cnpj then month.

    An ``offset`` page keeps ``offset + limit`` rows per task and merges them
    in one task: right for the first pages, heavy for deep ones.  For deep
    paging pass ``after``, the ``(cnpj, data_referencia)`` of the last row
    already served; the page starts right after it.  That bound is a plain
    comparison on cnpj, so it reaches the scan (on the stored history, range
    sorted by cnpj, whole row groups are skipped), and each task keeps only
    ``offset + limit`` rows past the bound.
    """
    return ordered_page(history.select(*HISTORY_COLUMNS), ["cnpj", MONTH], limit, offset, after)


def get_lead(history: DataFrame, cnpj: str | Column, month: str | Column) -> DataFrame:
    """The history row of one cnpj in one month; empty when absent."""
    return history.where((F.col("cnpj") == _value(cnpj)) & (F.col(MONTH) == _value(month))).select(*HISTORY_COLUMNS).limit(1)


def lead_history_of(history: DataFrame, cnpj: str | Column) -> DataFrame:
    """Every monthly snapshot of one cnpj."""
    return history.where(F.col("cnpj") == _value(cnpj)).select(*HISTORY_COLUMNS)


def by_uf(
    history: DataFrame, uf: str | Column, month: str | Column, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0,
    after: str | None = None,
) -> DataFrame:
    """A page of one month's leads in one state (``after``: the last cnpj served)."""
    rows = history.where((F.col("uf") == _value(uf)) & (F.col(MONTH) == _value(month)))
    return ordered_page(rows.select(*HISTORY_COLUMNS), ["cnpj"], limit, offset, _key(after))


def by_cnae(
    history: DataFrame, cnae: str | Column, month: str | Column, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0,
    after: str | None = None,
) -> DataFrame:
    """A page of one month's leads with one main activity code (secondary codes are not searched)."""
    rows = history.where((F.col("cnae") == _value(cnae)) & (F.col(MONTH) == _value(month)))
    return ordered_page(rows.select(*HISTORY_COLUMNS), ["cnpj"], limit, offset, _key(after))


def by_cnae_municipio_uf(
    history: DataFrame,
    cnae: str | Column,
    municipio: str | Column,
    uf: str | Column,
    month: str | Column,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
    after: str | None = None,
) -> DataFrame:
    """A page of one month's leads with an activity, a town name and a state.

    A town name shared by several states matches only the requested state.
    ``after`` is the last cnpj served, for paging deep without an offset.
    """
    rows = history.where(
        (F.col("cnae") == _value(cnae))
        & (F.col("municipio_nome") == _value(municipio))
        & (F.col("uf") == _value(uf))
        & (F.col(MONTH) == _value(month))
    )
    return ordered_page(rows.select(*HISTORY_COLUMNS), ["cnpj"], limit, offset, _key(after))
