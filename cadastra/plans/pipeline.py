"""Month loads: staging, insert-only lookups, current leads and the snapshot history.

``month_load`` is the unit of work and is safe to repeat:

1. validate: the month's active keys and its new lookup codes must be
   unique and not NULL; otherwise nothing is written;
2. replace both staging tables with the month's rows;
3. append the lookup codes not yet stored (stored texts never change);
4. rebuild ``leads_current`` from staging and the lookups;
5. append the current leads whose cnpj has no snapshot row for the month.

Reloading a month adds only unseen keys and never updates or deletes, and
``leads_current`` always holds the month processed last.  ``history_backfill``
runs month loads oldest first and records finished months, so an interrupted
run resumes at the first unfinished month; a partly appended month is
completed by key, never duplicated.  ``bulk_backfill`` reaches the same
state in one job when starting from empty.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.common import together
from cadastra.operators.dimensions import first_seen
from cadastra.operators.history import history_months, lead_history
from cadastra.operators.leads import MONTH, active_rows, build_leads, lead_months, stage_companies, stage_establishments
from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import ESTABLISHMENT_KEY
from cadastra.sources.registry import first_publication, latest_versions, publication_list

log = logging.getLogger(__name__)

LOOKUPS = (("dim_cnae", "descricao"), ("dim_municipio", "nome"))
StepHook = Callable[[str, str], None]


class KeyViolationError(RuntimeError):
    """A load would break a primary key; nothing of that month was written."""


class EmptyFamilyError(RuntimeError):
    """A delivery lacks one of its file families; the tables were left untouched."""


class IncompleteDeliveryError(RuntimeError):
    """An archive the loader needs could not be expanded; the month was not loaded."""


def _no_hook(month: str, step: str) -> None:
    return None


def month_key_violations(wh: Warehouse, establishments: DataFrame, cnaes: DataFrame, municipios: DataFrame) -> DataFrame:
    """Keys of one month that would break ``leads_current``, ``dim_cnae`` or ``dim_municipio``.

    Output ``(tabela, chave, linhas)``.  Lookup codes already stored are not
    checked: the load skips them.
    """
    rows = active_rows(establishments).select("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    triple = F.struct("cnpj_basico", "cnpj_ordem", "cnpj_dv")
    leads = (
        rows.groupBy(F.concat("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("chave"))
        .agg(F.count(F.lit(1)).alias("linhas"), (F.min(triple) != F.max(triple)).alias("_dup"))
        .where(F.col("chave").isNull() | F.col("_dup"))
        .select(F.lit("leads_current").alias("tabela"), "chave", "linhas")
    )
    out = leads
    for (table, _), rows_of_month in zip(LOOKUPS, (cnaes, municipios)):
        stored = wh.read(table).select("codigo")
        empty = stored.select(F.count(F.lit(1))).scalar() == 0
        counts = rows_of_month.groupBy(F.col("codigo").alias("chave")).agg(F.count(F.lit(1)).alias("linhas"))
        new = counts.join(stored, counts["chave"] == stored["codigo"], "left_anti")
        bad = new.where((F.col("chave").isNotNull() & (F.col("linhas") > 1)) | (F.col("chave").isNull() & empty))
        out = out.unionByName(bad.select(F.lit(table).alias("tabela"), "chave", "linhas"))
    return out


def stage(wh: Warehouse, establishments: DataFrame, companies: DataFrame, allow_empty_companies: bool = False) -> None:
    """Replace both staging tables together.

    Both new versions are written beside the live tables with their rows
    counted on the way; a family without rows discards them and fails, so
    the live staging tables never change.
    """
    est_version, est_rows = wh.write_version("estabelecimentos_raw", stage_establishments(establishments))
    emp_version, emp_rows = wh.write_version("empresas_raw", stage_companies(companies))
    if est_rows == 0 or (emp_rows == 0 and not allow_empty_companies):
        wh.discard_version("estabelecimentos_raw", est_version)
        wh.discard_version("empresas_raw", emp_version)
        family = "establishment" if est_rows == 0 else "company"
        raise EmptyFamilyError(f"no {family} rows to stage")
    wh.switch("estabelecimentos_raw", est_version)
    wh.switch("empresas_raw", emp_version)


def load_lookups(wh: Warehouse, cnaes: DataFrame, municipios: DataFrame) -> None:
    """Append lookup codes not yet stored, with this delivery's text; NULL codes are dropped."""
    for (table, text), rows in zip(LOOKUPS, (cnaes, municipios)):
        stored = wh.read(table).select("codigo")
        new = rows.where(F.col("codigo").isNotNull()).select("codigo", text).join(stored, "codigo", "left_anti")
        wh.append(table, new)


def rebuild_current(wh: Warehouse, legacy_swap: bool = False) -> None:
    """Replace ``leads_current`` with the leads built from staging and the lookups."""
    leads = build_leads(
        wh.read("estabelecimentos_raw"),
        wh.read("empresas_raw"),
        wh.read("dim_cnae"),
        wh.read("dim_municipio"),
        legacy_swap=legacy_swap,
    )
    wh.replace("leads_current", leads)


def append_snapshot(wh: Warehouse, month: str, keep_appended: str | None = None) -> DataFrame | None:
    """Append current leads whose cnpj has no history row for ``month``, stamped ``month``.

    Only that month's partition is read for the decision.  With
    ``keep_appended`` (a folder), the appended rows are first written there
    and returned.
    """
    current = wh.read("leads_current")
    have = wh.read("leads").where(F.col(MONTH) == F.lit(month)).select("cnpj")
    new = current.join(have, "cnpj", "left_anti").withColumn(MONTH, F.lit(month))
    if keep_appended is None:
        wh.append("leads", new)
        return None
    new.write.mode("errorifexists").parquet(keep_appended)
    appended = wh.spark.read.parquet(keep_appended)
    wh.append("leads", appended)
    return wh.spark.read.parquet(keep_appended)


def month_load(
    wh: Warehouse,
    establishments: DataFrame,
    companies: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    month: str,
    load_lookup_rows: bool = True,
    allow_empty_companies: bool = False,
    on_step: StepHook = _no_hook,
    keep_appended: str | None = None,
) -> DataFrame | None:
    """Load one month's rows (already restricted to that month) onto the warehouse."""
    cn = cnaes if load_lookup_rows else cnaes.limit(0)
    mu = municipios if load_lookup_rows else municipios.limit(0)
    violations = month_key_violations(wh, establishments, cn, mu).limit(20).collect()
    if violations:
        raise KeyViolationError(f"month {month}: {[tuple(r) for r in violations]}")
    on_step(month, "validated")
    stage(wh, establishments, companies, allow_empty_companies)
    on_step(month, "staged")
    load_lookups(wh, cn, mu)
    on_step(month, "lookups")
    rebuild_current(wh)
    on_step(month, "leads_current")
    appended = append_snapshot(wh, month, keep_appended)
    on_step(month, "history")
    return appended


def repair_month(wh: Warehouse, establishments: DataFrame, companies: DataFrame, month: str) -> None:
    """Rebuild one stored month from all its publications, the latest one first for each id.

    Ordinary loads only add unseen leads, so what a late publication corrects
    never reaches the history.  Here the month's leads are built anew, against
    the lookups as stored, and take the place of all its rows at once.  Other
    months and ``leads_current`` stay as they are.  Repeating a repair changes
    nothing; without rows of the month, or with broken keys, nothing is written.
    """
    rows = latest_versions(establishments, month, ESTABLISHMENT_KEY)
    owners = latest_versions(companies, month, ["cnpj_basico"])
    sound = lead_months(active_rows(rows))
    if not sound:
        raise EmptyFamilyError(f"month {month}: no active establishments to rebuild it from")
    if not sound[month]:
        raise KeyViolationError(f"month {month}: a cnpj is missing or ambiguous")
    wh.replace_month(month, build_leads(rows.drop(MONTH), owners.drop(MONTH), wh.read("dim_cnae"), wh.read("dim_municipio")))


def _month_rows(df: DataFrame, month: str) -> DataFrame:
    return df.where(F.col(MONTH) == F.lit(month))


def history_backfill(
    wh: Warehouse,
    establishments: DataFrame,
    companies: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    months: list[str] | None = None,
    run: str = "backfill",
    on_step: StepHook = _no_hook,
) -> list[str]:
    """Load every staged month (first publications) oldest first; return the months loaded now.

    Months recorded as finished by an earlier run with the same ``run`` name
    are skipped, so a rerun after an interruption resumes where it stopped.
    """
    wh.setup()
    if months is None:
        months = sorted(r[0] for r in establishments.select(MONTH).distinct().collect())
    done = wh.finished_months(run)
    loaded = []
    est = first_publication(establishments)
    emp = first_publication(companies)
    for month in months:
        if month in done:
            continue
        month_load(
            wh,
            _month_rows(est, month),
            _month_rows(emp, month),
            _month_rows(cnaes, month),
            _month_rows(municipios, month),
            month,
            on_step=on_step,
        )
        wh.mark_finished(month, run)
        on_step(month, "finished")
        loaded.append(month)
    return loaded


def bulk_backfill(
    wh: Warehouse,
    establishments: DataFrame,
    companies: DataFrame,
    cnaes: DataFrame,
    municipios: DataFrame,
    months: list[str],
    run: str = "backfill",
    publications: list[tuple[str, int]] | None = None,
) -> None:
    """Bring an empty warehouse to the state ``history_backfill`` over ``months`` leaves, in one pass.

    Lookups, the whole history and the last month's staging and current
    leads are each written once instead of once per month.  ``publications``
    are those of the establishments, if known already.
    """
    wh.setup()
    if not months:
        return
    months = sorted(months)
    last = months[-1]
    if publications is None:
        publications = publication_list(establishments)
    published = [(m, p) for m, p in publications if m in months]
    cn = _in(cnaes, months)
    mu = _in(municipios, months)
    with_leads, bad = history_months(establishments, cn, mu, publications=published)
    if bad is not None:
        raise KeyViolationError(f"month {bad} breaks a key; load months one by one to stop there")
    for (table, text), rows in zip(LOOKUPS, (cn, mu)):
        wh.append(table, first_seen(rows, text, stop_at_violation=False).select("codigo", text))

    def load_history() -> None:
        wh.append("leads", lead_history(establishments, companies, cn, mu, months=with_leads, publications=published))

    def load_last_month() -> None:
        stage(wh, first_publication(establishments, last, published), first_publication(companies, last))
        rebuild_current(wh)

    # Both need only the lookups, and the short steps of one fill the cores that the other leaves idle.
    together(load_history, load_last_month)
    for month in months:
        wh.mark_finished(month, run)


def _in(df: DataFrame, months: list[str]) -> DataFrame:
    return df.where(F.col(MONTH).isin(months))


def load_lookup_months(wh: Warehouse, table: str, rows: DataFrame, months: list[str] | None = None) -> list[str]:
    """Insert-only loads of one lookup, oldest month first, validating each month before appending.

    Stops with ``KeyViolationError`` at the first month whose new codes repeat
    (or whose NULL codes would enter an empty lookup); that month adds nothing.
    """
    text = dict(LOOKUPS)[table]
    wh.setup()
    if months is None:
        months = sorted(r[0] for r in rows.select(MONTH).distinct().collect())
    for month in months:
        part = _month_rows(rows, month)
        stored = wh.read(table).select("codigo")
        empty = stored.limit(1).count() == 0
        counts = part.groupBy("codigo").agg(F.count(F.lit(1)).alias("n")).join(stored, "codigo", "left_anti")
        bad = counts.where((F.col("codigo").isNotNull() & (F.col("n") > 1)) | (F.col("codigo").isNull() & F.lit(empty)))
        sample = bad.limit(20).collect()
        if sample:
            raise KeyViolationError(f"{table} month {month}: {[tuple(r) for r in sample]}")
        new = part.where(F.col("codigo").isNotNull()).select("codigo", text).join(stored, "codigo", "left_anti")
        wh.append(table, new)
    return months
