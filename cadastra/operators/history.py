"""The monthly snapshot history, derived in one job from the staged deliveries.

A sequential loader (see ``cadastra.plans.pipeline``) appends one month at a
time.  Because every month's leads depend on earlier months only through the
insert-only lookups, the whole history can also be stated at once:

* each month uses its first publication;
* the lookups as of month M are the codes first seen at or before M;
* leads of all months are consolidated in a single aggregation keyed by
  (month, cnpj);
* a loader stops at the first month whose lead or lookup keys are broken, so
  that month and all later ones are left out.

This turns N sequential month loads into one shuffle, which is what the
reports over the history use.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.columns import cnpj as cnpj_of_rows
from cadastra.functions.columns import cnpj_is
from cadastra.operators.common import bounded_broadcast, materialize
from cadastra.operators.dimensions import dimension_violations, first_seen
from cadastra.operators.leads import (
    MONTH,
    _company_summary,
    active_rows,
    consolidate,
    enrich_cnae,
    enrich_municipio,
    lead_months,
    stage_companies,
    stage_establishments,
)
from cadastra.schemas import HISTORY_COLUMNS
from cadastra.sources.registry import first_publication, publication_list


def history_months(
    establishments: DataFrame, cnaes: DataFrame, municipios: DataFrame, until: str | None = None,
    publications: list[tuple[str, int]] | None = None,
) -> tuple[list[str], str | None]:
    """The months that the history holds (up to ``until``), and the one whose broken keys stop the loads.

    Reads only id columns, with one short row a month coming back.  With
    ``publications`` (of the establishments, as ``publication_list`` gives
    them), only these count, and they are not read again.
    """
    if publications is None:
        publications = publication_list(establishments)
    publications = [(m, p) for m, p in publications if until is None or m <= until]
    leads = lead_months(active_rows(first_publication(establishments, publications=publications)))
    broken = [month for month, sound in leads.items() if not sound]
    months = sorted({m for m, _ in publications})
    for lookup in (cnaes, municipios):
        broken += [r[0] for r in dimension_violations(lookup, months).select(MONTH).distinct().collect()]
    stop = min(broken, default=None)
    return sorted(m for m in leads if stop is None or m < stop), stop


def lead_history(
    establishments: DataFrame,
    companies: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    legacy_swap: bool = False,
    cnpj: str | None = None,
    until: str | None = None,
    months: list[str] | None = None,
    ids: DataFrame | None = None,
    publications: list[tuple[str, int]] | None = None,
) -> DataFrame:
    """The snapshot history a month-by-month load from empty would leave.

    Output: the 11 lead columns and ``data_referencia``; one row per
    (cnpj, month), for every staged month (up to ``until``) before the first
    one that fails its key checks.  With ``cnpj``, only that establishment's
    rows are built; key checks still read every row, so the months kept are the
    same.  ``months`` are those of ``history_months``, if known already, or some
    of them.  With ``ids`` (``cnpj, cnpj_basico``), rows of other establishments
    and companies are dropped before anything is shuffled.  ``publications`` are
    as in ``history_months``.
    """
    pubs = publication_list(establishments) if publications is None else publications
    if months is None:
        months, _ = history_months(establishments, cnaes, municipios, until, pubs)
    loaded = [m for m in sorted({m for m, _ in pubs}) if months and m <= months[-1]]
    est = first_publication(establishments, publications=[(m, p) for m, p in pubs if m in months])
    emp = first_publication(companies).where(F.col(MONTH).isin(months))
    dim_cnae = materialize(first_seen(cnaes, "descricao", loaded, stop_at_violation=False))
    dim_municipio = materialize(first_seen(municipios, "nome", loaded, stop_at_violation=False))
    rows = active_rows(stage_establishments(est))
    if cnpj is not None:
        rows = rows.where(cnpj_is(cnpj))
    if ids is not None:
        rows = rows.join(bounded_broadcast(ids.select(F.col("cnpj").alias("_id"))), cnpj_of_rows() == F.col("_id"), "left_semi")
        emp = emp.join(bounded_broadcast(ids.select("cnpj_basico").distinct()), "cnpj_basico", "left_semi")
    grouped = consolidate(enrich_municipio(enrich_cnae(rows, dim_cnae), dim_municipio))
    summary = _company_summary(stage_companies(emp, legacy_swap), True)
    return grouped.join(summary, [MONTH, "cnpj_basico"], "left").select(*HISTORY_COLUMNS)


# The row column whose largest value a lead column shows.
SOURCES = {"cnae": "cnae_fiscal_principal", "uf": "uf"}


def first_matching_leads(
    establishments: DataFrame, companies: DataFrame, cnaes: DataFrame, municipios: DataFrame, month: str,
    wanted: dict[str, str], count: int, after: str | None = None,
) -> DataFrame:
    """Leads of one month that hold the ``wanted`` values: at least the first ``count`` by cnpj, or all there are.

    A lead shows the largest value of its rows, so it can only match when one of
    its rows does.  The smallest ids with such a row are picked from the scan,
    and only these leads are built.  Some may turn out to show another value;
    then more ids are picked.  With ``after``, only larger ids count.
    """
    months, _ = history_months(establishments, cnaes, municipios, month)
    tables = (establishments, companies, cnaes, municipios)
    if month not in months:
        return lead_history(*tables, months=[])
    column = next(c for c in SOURCES if c in wanted)
    rows = active_rows(first_publication(establishments, month)).where(F.col(SOURCES[column]) == wanted[column])
    ids = rows.select(cnpj_of_rows().alias("cnpj"), "cnpj_basico").distinct()
    if after is not None:
        ids = ids.where(F.col("cnpj") > after)
    picked = count + count // 10
    while True:
        some = materialize(ids.orderBy("cnpj").limit(picked))
        leads = lead_history(*tables, months=[month], ids=some)
        leads = materialize(leads.where(reduce(and_, (F.col(c) == v for c, v in wanted.items()))))
        if leads.count() >= count or some.count() < picked:
            return leads
        picked *= 4


def month_leads(
    establishments: DataFrame,
    companies: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    month: str,
    legacy_swap: bool = False,
) -> DataFrame:
    """Leads of one month's first publication, against the lookups as loaded up to that month."""
    from cadastra.operators.dimensions import as_of
    from cadastra.operators.leads import build_leads

    est = first_publication(establishments, month).drop(MONTH)
    emp = first_publication(companies, month).drop(MONTH)
    dim_cnae = materialize(as_of(first_seen(cnaes, "descricao"), month, "descricao"))
    dim_municipio = materialize(as_of(first_seen(municipios, "nome"), month, "nome"))
    return build_leads(est, emp, dim_cnae, dim_municipio, legacy_swap=legacy_swap)
