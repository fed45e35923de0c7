"""Named jobs: each takes a session and the folder holding the registry tables.

Every function reads the staged registry tables (``estabelecimentos``,
``empresas``, ``cnaes``, ``municipios``), the stored listings and landed-file
inventory (``listagens``, ``arquivos``) or the landed archives
(``pacotes``), and returns a DataFrame.  Jobs that write tables do so in a
new folder under the session's shared folder (``spark.checkpoint.dir``) and
return the written table.  Defaults mirror the typical monthly run.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import approx, identifiers, manifest, outreach, reports, search, survival
from cadastra.operators.dimensions import (
    as_of,
    description_drift,
    dimension_violations,
    first_seen,
    new_codes,
)
from cadastra.operators.common import materialize
from cadastra.operators.history import first_matching_leads, history_months, lead_history, month_leads
from cadastra.operators.leads import (
    MONTH,
    active_rows,
    enrich_cnae as _enrich_cnae,
    enrich_company as _enrich_company,
    enrich_municipio as _enrich_municipio,
    lead_months,
    stage_companies,
)
from cadastra.plans import archived, exports, ingest, pipeline, publications
from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import ESTABLISHMENT_KEY, EXPANSION_SCHEMA, STAGED_ESTABLISHMENT_COLUMNS
from cadastra.session import new_run_dir
from cadastra.sources.archives import bad_archives as _bad_archives
from cadastra.sources.csv_families import DEFAULT_ENCODING, FAMILIES
from cadastra.sources.listings import listing_entries as _listing_entries
from cadastra.sources.registry import first_publication, later_publications, publication_list, read_table

log = logging.getLogger(__name__)

# Defaults of the monthly run.
LATEST_MONTH = "2024-12"
LOOKUP_CHECK_MONTH = "2024-11"
ARCHIVED_MONTH = "2025-01"
REFRESH_AS_OF = "2025-01-20T12:00:00Z"
LOAD_AS_OF = "2024-12-20T00:00:00Z"
WINDOW_DAYS = 15
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240701


def _tables(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, sf_dir, n) for n in names]


def history(spark: SparkSession, sf_dir: str, cnpj: str | None = None, until: str | None = None) -> DataFrame:
    """The snapshot history a month-by-month backfill of the staged deliveries leaves (of one ``cnpj``, up to a month)."""
    return lead_history(*_registry(spark, sf_dir), cnpj=cnpj, until=until)


def _history_and_months(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    est, emp, cn, mu = _registry(spark, sf_dir)
    months, _ = history_months(est, cn, mu)
    return lead_history(est, emp, cn, mu, months=months), months


# ------------------------------------------------------------------ lead build


def lead_build(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """One lead per active establishment of a month, against the lookups loaded up to it."""
    est, emp, cn, mu = _tables(spark, sf_dir, "estabelecimentos", "empresas", "cnaes", "municipios")
    return month_leads(est, emp, cn, mu, month)


def lead_build_legacy_swap(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """Leads as stored by a positional insert: size class and legal form trade columns."""
    est, emp, cn, mu = _tables(spark, sf_dir, "estabelecimentos", "empresas", "cnaes", "municipios")
    return month_leads(est, emp, cn, mu, month, legacy_swap=True)


def active_establishments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active establishment rows of every month and publication, as staged columns."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return active_rows(est).select(*STAGED_ESTABLISHMENT_COLUMNS, MONTH, "arquivo")


def _month_active(spark: SparkSession, sf_dir: str, month: str) -> DataFrame:
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return active_rows(first_publication(est, month))


def enrich_company(spark: SparkSession, sf_dir: str, month: str = LOOKUP_CHECK_MONTH) -> DataFrame:
    """Active rows of a month paired with every company row of equal root; unmatched rows kept."""
    (emp,) = _tables(spark, sf_dir, "empresas")
    rows = _month_active(spark, sf_dir, month).select(*ESTABLISHMENT_KEY)
    companies = stage_companies(first_publication(emp, month).drop(MONTH))
    return _enrich_company(rows, companies).select(*ESTABLISHMENT_KEY, "razao_social", "porte_empresa", "natureza_juridica")


def enrich_cnae(spark: SparkSession, sf_dir: str, month: str = LOOKUP_CHECK_MONTH) -> DataFrame:
    """Active rows of a month with the stored description of their main activity code."""
    (cn,) = _tables(spark, sf_dir, "cnaes")
    rows = _month_active(spark, sf_dir, month).select(*ESTABLISHMENT_KEY, "cnae_fiscal_principal")
    return _enrich_cnae(rows, materialize(as_of(first_seen(cn, "descricao"), month, "descricao")))


def enrich_municipio(spark: SparkSession, sf_dir: str, month: str = LOOKUP_CHECK_MONTH) -> DataFrame:
    """Active rows of a month with the stored name of their municipality code."""
    (mu,) = _tables(spark, sf_dir, "municipios")
    rows = _month_active(spark, sf_dir, month).select(*ESTABLISHMENT_KEY, "municipio", "uf")
    return _enrich_municipio(rows, materialize(as_of(first_seen(mu, "nome"), month, "nome")))


# --------------------------------------------------------------------- lookups


def _lookup_warehouse(spark: SparkSession, sf_dir: str, table: str, name: str) -> DataFrame:
    (rows,) = _tables(spark, sf_dir, name)
    wh = Warehouse(spark, new_run_dir(spark, table))
    try:
        pipeline.load_lookup_months(wh, table, rows)
    except pipeline.KeyViolationError as err:
        log.warning("lookup load stopped: %s", err)
    return wh.read(table)


def dim_cnae_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The activity lookup after insert-only loads of every delivery, oldest first."""
    return _lookup_warehouse(spark, sf_dir, "dim_cnae", "cnaes")


def dim_municipio_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The municipality lookup after insert-only loads of every delivery, oldest first."""
    return _lookup_warehouse(spark, sf_dir, "dim_municipio", "municipios")


def new_dimension_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes each lookup delivery adds, in load order."""
    cn, mu = _tables(spark, sf_dir, "cnaes", "municipios")
    return new_codes(first_seen(cn, "descricao"), "descricao", "dim_cnae").unionByName(
        new_codes(first_seen(mu, "nome"), "nome", "dim_municipio")
    )


def cnae_description_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered activity descriptions that differ from the stored (first) one."""
    (cn,) = _tables(spark, sf_dir, "cnaes")
    return description_drift(cn, "descricao").select(
        "codigo", MONTH, F.col("armazenada").alias("descricao_armazenada"), F.col("entregue").alias("descricao_entregue")
    )


def municipio_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipality names used by several codes in one delivery."""
    (mu,) = _tables(spark, sf_dir, "municipios")
    return reports.name_collisions(mu).select(MONTH, "nome", "codigos")


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys that would break the current-lead or lookup keys in any staged delivery."""
    est, cn, mu = _tables(spark, sf_dir, "estabelecimentos", "cnaes", "municipios")
    rows = active_rows(first_publication(est))
    triple = F.struct(*ESTABLISHMENT_KEY)
    leads = (
        rows.groupBy(MONTH, F.concat(*ESTABLISHMENT_KEY).alias("chave"))
        .agg(F.count(F.lit(1)).alias("linhas"), (F.min(triple) != F.max(triple)).alias("_dup"))
        .where(F.col("chave").isNull() | F.col("_dup"))
        .select(F.lit("leads_current").alias("tabela"), MONTH, "chave", "linhas")
    )
    lookups = [
        dimension_violations(df).select(F.lit(t).alias("tabela"), MONTH, "chave", "linhas")
        for t, df in (("dim_cnae", cn), ("dim_municipio", mu))
    ]
    return leads.unionByName(lookups[0]).unionByName(lookups[1])


def unmatched_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Activity and municipality codes of active rows unknown to the lookups of their month."""
    est, cn, mu = _tables(spark, sf_dir, "estabelecimentos", "cnaes", "municipios")
    return reports.unmatched_codes(
        first_publication(est), materialize(first_seen(cn, "descricao")), materialize(first_seen(mu, "nome"))
    )


# ----------------------------------------------------------- delivery reports


def orphan_establishments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roots with active establishments but no company row in the same delivery."""
    est, emp = _tables(spark, sf_dir, "estabelecimentos", "empresas")
    return reports.orphan_establishments(first_publication(est), first_publication(emp))


def duplicate_establishment_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Establishment ids delivered more than once in a month, with their distinct versions."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return reports.duplicate_keys(first_publication(est)).select(MONTH, *ESTABLISHMENT_KEY, "linhas", "versoes")


def establishment_id_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The correct id behind every delivered one: zeros filled up, check digits computed."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return identifiers.repaired_ids(est)


def lead_life_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long establishments of each line of business stay active, by age."""
    est, _, cn, mu = _registry(spark, sf_dir)
    months, _ = history_months(est, cn, mu)
    return survival.life_table(active_rows(first_publication(est)), months)


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Establishments per registration-status change between consecutive deliveries."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return reports.status_transitions(first_publication(est))


def company_branch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active branches and states per company root and month."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return reports.branch_counts(first_publication(est))


def month_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loaded month: delivered and active rows, leads and the gaps joins leave."""
    est, emp, cn, mu = _registry(spark, sf_dir)
    months, stop = history_months(est, cn, mu)
    delivered = first_publication(est)
    loaded = delivered if stop is None else delivered.where(F.col(MONTH) < stop)
    return reports.month_load_report(loaded, lead_history(est, emp, cn, mu, months=months))


def approx_top_municipios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each month's twenty municipality codes with the most active rows."""
    (est,) = _tables(spark, sf_dir, "estabelecimentos")
    return approx.top_municipios(first_publication(est), 20)


# ------------------------------------------------------------- history reports


def leads_count_by_uf_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leads per state and month."""
    return reports.leads_per_uf_month(history(spark, sf_dir))


def leads_count_by_cnae_municipio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leads and reachable leads per month, state, town and activity."""
    return reports.market_size(history(spark, sf_dir))


def lead_contact_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month and state: leads with an e-mail, a phone, both, and the share with either."""
    return reports.contact_coverage(history(spark, sf_dir))


def leads_month_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """cnpjs entering or leaving the leads between consecutive months."""
    return reports.membership_changes(*_history_and_months(spark, sf_dir))


def lead_field_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute changes of leads present in consecutive months."""
    leads, months = _history_and_months(spark, sf_dir)
    return reports.field_changes(leads, months=months)


def lead_validity_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The history condensed: one row for as long as a lead stays unchanged."""
    return reports.validity_periods(*_history_and_months(spark, sf_dir))


def lead_activity_directory(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """Every activity, main or secondary, of a month's leads; fails when the month's lead keys are broken."""
    (cn,) = _tables(spark, sf_dir, "cnaes")
    rows = _month_active(spark, sf_dir, month)
    if not all(lead_months(rows).values()):
        raise pipeline.KeyViolationError(f"month {month}: a cnpj is missing or ambiguous")
    return outreach.activity_directory(rows, materialize(as_of(first_seen(cn, "descricao"), month, "descricao")))


def lead_contact_groups(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """A month's leads grouped by whom they reach, through company, e-mail or phone."""
    return outreach.contact_groups(history(spark, sf_dir, until=month).where(F.col(MONTH) == month))


def approx_distinct_companies_by_uf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct companies with active leads per month and state."""
    return approx.distinct_companies_by_uf(history(spark, sf_dir))


def lead_sample_by_uf(spark: SparkSession, sf_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded one-percent Bernoulli sample of the leads, independent per lead."""
    return approx.bernoulli_sample(history(spark, sf_dir), fraction, seed, ["cnpj", MONTH])


# ---------------------------------------------------------------------- search


def lead_by_cnpj(spark: SparkSession, sf_dir: str, cnpj: str | None = None, month: str = LATEST_MONTH) -> DataFrame:
    """The lead of one cnpj in one month (default: the month's smallest cnpj)."""
    if cnpj is not None:
        return search.get_lead(history(spark, sf_dir, cnpj, month), cnpj, month)
    h = materialize(history(spark, sf_dir, until=month).where(F.col(MONTH) == month))
    return search.get_lead(h, h.select(F.min("cnpj")).scalar(), month)


def lead_history_by_cnpj(spark: SparkSession, sf_dir: str, cnpj: str | None = None) -> DataFrame:
    """Every monthly snapshot of one cnpj (default: the one present in most months)."""
    if cnpj is not None:
        return search.lead_history_of(history(spark, sf_dir, cnpj), cnpj)
    h = history(spark, sf_dir)
    return search.lead_history_of(h, search.most_frequent(h, "cnpj"))


def _matching(spark: SparkSession, sf_dir: str, month: str, wanted: dict[str, str], limit: int, offset: int, after: str | None) -> DataFrame:
    """The leads that a page of a search needs, built for the ids that can match."""
    limit, offset = search.page_bounds(limit, offset)
    return first_matching_leads(*_registry(spark, sf_dir), month, wanted, offset + limit, after)


def leads_by_uf(
    spark: SparkSession, sf_dir: str, uf: str = "SP", month: str = LATEST_MONTH, limit: int = 100, offset: int = 0,
    after: str | None = None,
) -> DataFrame:
    """A page of a month's leads in one state."""
    return search.by_uf(_matching(spark, sf_dir, month, {"uf": uf}, limit, offset, after), uf, month, limit, offset, after)


def leads_by_cnae(
    spark: SparkSession, sf_dir: str, cnae: str | None = None, month: str = LATEST_MONTH, limit: int = 100,
    offset: int = 0, after: str | None = None,
) -> DataFrame:
    """A page of a month's leads with one activity (default: the month's most common)."""
    if cnae is None:
        h = materialize(history(spark, sf_dir, until=month).where(F.col(MONTH) == month))
        cnae = search.most_frequent(h, "cnae")
    else:
        h = _matching(spark, sf_dir, month, {"cnae": cnae}, limit, offset, after)
    return search.by_cnae(h, cnae, month, limit, offset, after)


def leads_by_cnae_municipio_uf(
    spark: SparkSession,
    sf_dir: str,
    cnae: str | None = None,
    municipio: str | None = None,
    uf: str = "SP",
    month: str = LATEST_MONTH,
    limit: int = 100,
    offset: int = 0,
    after: str | None = None,
) -> DataFrame:
    """A page of a month's leads with an activity, in a town and state.

    Defaults: the most common activity among the state's leads that month,
    and the most common town name among those same leads.
    """
    if cnae is None or municipio is None:
        h = materialize(history(spark, sf_dir, until=month).where((F.col(MONTH) == month) & (F.col("uf") == uf)))
        cnae = cnae if cnae is not None else search.most_frequent(h, "cnae")
        municipio = municipio if municipio is not None else search.most_frequent(h, "municipio_nome")
    else:
        h = _matching(spark, sf_dir, month, {"cnae": cnae, "municipio_nome": municipio, "uf": uf}, limit, offset, after)
    return search.by_cnae_municipio_uf(h, cnae, municipio, uf, month, limit, offset, after)


def leads_page(
    spark: SparkSession, sf_dir: str, limit: int = 100, offset: int = 0, after: tuple[str, str] | None = None
) -> DataFrame:
    """A page of the whole history, by cnpj then month (``after``: the last (cnpj, month) served)."""
    return search.list_leads(history(spark, sf_dir), limit, offset, after)


def leads_page_capped(spark: SparkSession, sf_dir: str, limit: int = 5000, offset: int = 0) -> DataFrame:
    """A page request above the maximum size: served capped at 1000 rows, never refused."""
    return search.list_leads(history(spark, sf_dir), limit, offset)


# -------------------------------------------------------------------- manifests


def listing_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every entry of the stored listing replies."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    return _listing_entries(ls)


def month_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month folders of the root listing with their modification time."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    return manifest.month_folders(ls)


def updated_months(spark: SparkSession, sf_dir: str, as_of: str = REFRESH_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Months modified within the window, in load order."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    return manifest.updated_months(ls, as_of, days)


def relevant_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives of the four families in every month listing."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    return manifest.relevant_archives(ls)


def missing_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Needed archives absent or empty in the landing folders."""
    ls, files = _tables(spark, sf_dir, "listagens", "arquivos")
    return manifest.missing_archives(manifest.relevant_archives(ls), files)


def landed_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Needed archives already landed with content."""
    ls, files = _tables(spark, sf_dir, "listagens", "arquivos")
    return manifest.landed_archives(manifest.relevant_archives(ls), files)


def delivery_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per listed month: expected, present, missing and other files, and completeness."""
    ls, files = _tables(spark, sf_dir, "listagens", "arquivos")
    return manifest.delivery_summary(manifest.relevant_archives(ls), files)


def refresh_plan(spark: SparkSession, sf_dir: str, as_of: str = REFRESH_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Which recently updated months can load now, and in which order."""
    ls, files = _tables(spark, sf_dir, "listagens", "arquivos")
    return manifest.refresh_plan(ls, files, as_of, days)


# --------------------------------------------------------------------- archives


def expand_landed(
    spark: SparkSession, sf_dir: str, label: str, months: list[str] | None = None, target: str | None = None, suffix: str = ""
) -> tuple[str, DataFrame]:
    """Expand the landed archives (of ``months``) under ``target`` (default: a new run folder), or members ending in ``suffix``.

    Returns the target folder and the outcome rows.
    """
    (archives,) = _tables(spark, sf_dir, "pacotes")
    if months is not None:
        archives = archives.where(F.col(MONTH).isin(months))
    target = target or new_run_dir(spark, label)
    return target, ingest.expand(spark, archives, target, suffix=suffix)


def expand_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand every landed archive into its month folder; one outcome row per member."""
    return expand_landed(spark, sf_dir, "expand")[1]


def archive_expansion_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month: archives expanded, members written or refused, and archives that failed."""
    from cadastra.sources.archives import expansion_summary

    return expansion_summary(expand_landed(spark, sf_dir, "expand")[1])


def bad_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed archives that could not be expanded, with the kind of failure."""
    return _bad_archives(expand_landed(spark, sf_dir, "expand")[1])


def extract_updated_months(spark: SparkSession, sf_dir: str, as_of: str = REFRESH_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Expand the landed archives of the recently updated months only."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    months = [r["mes"] for r in manifest.updated_months(ls, as_of, days).select("mes").collect()]
    if not months:
        return spark.createDataFrame([], EXPANSION_SCHEMA)
    return expand_landed(spark, sf_dir, "extract", months)[1]


def encoding_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per archived text file: lines, and lines that are not valid UTF-8."""
    target, outcomes = expand_landed(spark, sf_dir, "encoding")
    (archives,) = _tables(spark, sf_dir, "pacotes")
    return ingest.line_validity(spark, archives, outcomes, target)


def _scan(spark: SparkSession, sf_dir: str, family: str) -> DataFrame:
    target, outcomes = expand_landed(spark, sf_dir, f"scan-{family}", suffix=FAMILIES[family].suffix)
    parsed = ingest.parse_once(ingest.read_members(spark, outcomes, target, family), os.path.join(target, "_lidos", family))
    ingest.log_rejects(parsed)
    return parsed


def scan_establishments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Establishment records of the archived delivery, 30 fields, malformed records rejected."""
    return ingest.family_records(_scan(spark, sf_dir, "estabelecimentos"), "estabelecimentos")


def scan_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Company records of the archived delivery, 7 fields, malformed records rejected."""
    return ingest.family_records(_scan(spark, sf_dir, "empresas"), "empresas")


def scan_cnaes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Activity-code records of the archived delivery."""
    return ingest.family_records(_scan(spark, sf_dir, "cnaes"), "cnaes")


def scan_municipios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipality records of the archived delivery."""
    return ingest.family_records(_scan(spark, sf_dir, "municipios"), "municipios")


def malformed_row_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered file of the four families: records kept, rejected, and rejected lines."""
    target, outcomes = expand_landed(spark, sf_dir, "malformed")
    frames = []
    for family in ("estabelecimentos", "empresas", "cnaes", "municipios"):
        try:
            parsed = ingest.read_members(spark, outcomes, target, family)
            frames.append(ingest.malformed_rows(ingest.parse_once(parsed, os.path.join(target, "_lidos", family))))
        except FileNotFoundError:
            continue
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_companies_legacy_swap(spark: SparkSession, sf_dir: str, month: str = "2024-07") -> DataFrame:
    """A month's company rows staged as a positional insert stores them (size and legal form swapped)."""
    (emp,) = _tables(spark, sf_dir, "empresas")
    return stage_companies(first_publication(emp, month).drop(MONTH), legacy_swap=True)


# --------------------------------------------------------------- warehouse jobs


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.setup()
    return wh


def _registry(spark: SparkSession, sf_dir: str):
    return _tables(spark, sf_dir, "estabelecimentos", "empresas", "cnaes", "municipios")


def _staged_months(est: DataFrame) -> list[str]:
    return sorted(r[0] for r in est.select(MONTH).distinct().collect())


def _one_month(est, emp, cn, mu, month):
    def pick(df: DataFrame) -> DataFrame:
        return df.where(F.col(MONTH) == month)

    return pick(first_publication(est)), pick(first_publication(emp)), pick(cn), pick(mu)


def history_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every staged month oldest first into an empty warehouse; return the history."""
    est, emp, cn, mu = _registry(spark, sf_dir)
    wh = _warehouse(spark, "history_backfill")
    pipeline.history_backfill(wh, est, emp, cn, mu)
    return wh.read("leads")


def staging_refresh(spark: SparkSession, sf_dir: str, month: str = "2024-09") -> DataFrame:
    """Replace both staging tables with a month's first publication; return the establishments."""
    est, emp = _tables(spark, sf_dir, "estabelecimentos", "empresas")
    wh = _warehouse(spark, "staging")
    pipeline.stage(wh, first_publication(est, month), first_publication(emp, month))
    return wh.read("estabelecimentos_raw")


def _seeded(spark: SparkSession, sf_dir: str, label: str, months_before: str | None = None, all_months: bool = False):
    est, emp, cn, mu = _registry(spark, sf_dir)
    published = publication_list(est)
    months = sorted({m for m, _ in published})
    seed = months if all_months else [m for m in months if months_before is not None and m < months_before]
    wh = _warehouse(spark, label)
    pipeline.bulk_backfill(wh, est, emp, cn, mu, seed, publications=published)
    return wh, est, emp, cn, mu


def month_load(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """Load one month onto the state earlier months left; return ``leads_current``."""
    wh, est, emp, cn, mu = _seeded(spark, sf_dir, "month_load", months_before=month)
    pipeline.month_load(wh, *_one_month(est, emp, cn, mu, month), month)
    return wh.read("leads_current")


def snapshot_append(spark: SparkSession, sf_dir: str, month: str = "2024-08") -> DataFrame:
    """Append a month's current leads unseen in the history; return the appended rows."""
    wh, est, emp, cn, mu = _seeded(spark, sf_dir, "snapshot_append", months_before=month)
    return pipeline.month_load(
        wh, *_one_month(est, emp, cn, mu, month), month, keep_appended=os.path.join(wh.root, "_appended", month)
    )


def reprocess_older_month(spark: SparkSession, sf_dir: str, month: str = "2024-07") -> DataFrame:
    """Reload an older month after newer ones; return ``leads_current`` (now that month)."""
    wh, est, emp, cn, mu = _seeded(spark, sf_dir, "reprocess", all_months=True)
    pipeline.month_load(wh, *_one_month(est, emp, cn, mu, month), month)
    return wh.read("leads_current")


def snapshot_reload_republished(spark: SparkSession, sf_dir: str, month: str = "2024-10") -> DataFrame:
    """Reload a month from its late republication; return the history rows it adds.

    The republication is staged alone, with the companies published last by
    then; lookups are not reloaded.
    """
    wh, est, emp, cn, mu = _seeded(spark, sf_dir, "republished", all_months=True)
    return _load_republished(wh, est, emp, cn, mu, month)


def _load_republished(wh: Warehouse, est: DataFrame, emp: DataFrame, cn: DataFrame, mu: DataFrame, month: str) -> DataFrame:
    later = later_publications(est, month)
    published = [p for _, p in publication_list(later)]
    known = [(m, p) for m, p in publication_list(emp, month) if published and p <= published[-1]]
    companies = first_publication(emp, publications=known[-1:])
    return pipeline.month_load(
        wh, later, companies, cn.limit(0), mu.limit(0), month, load_lookup_rows=False,
        keep_appended=os.path.join(wh.root, "_appended", month),
    )


def repair_month_snapshot(spark: SparkSession, sf_dir: str, month: str = "2024-10") -> DataFrame:
    """Rebuild a stored month with the corrections of its late publications; return its history rows."""
    wh, est, emp, _, _ = _seeded(spark, sf_dir, "repair", all_months=True)
    try:
        pipeline.repair_month(wh, est, emp, month)
    except (pipeline.KeyViolationError, pipeline.EmptyFamilyError) as problem:
        log.error("month not repaired: %s", problem)
    return wh.read("leads").where(F.col(MONTH) == month)


def storage_maintenance(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH, loads: int = 10) -> DataFrame:
    """Merge the small files that a republication and many loads of a month leave; return rows and files by table."""
    wh, est, emp, cn, mu = _seeded(spark, sf_dir, "maintenance", all_months=True)
    _load_republished(wh, est, emp, cn, mu, "2024-10")
    rows = _one_month(est, emp, cn, mu, month)
    for _ in range(loads):
        pipeline.month_load(wh, *rows, month)
    wh.merge_files()
    return wh.contents()


def lead_publication_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What was known about each month's leads after every publication."""
    est, emp, cn, mu = _registry(spark, sf_dir)
    months, stop = history_months(est, cn, mu)
    loaded = [m for m in _staged_months(est) if stop is None or m < stop]
    lookups = [materialize(first_seen(rows, text, loaded, stop_at_violation=False).select("codigo", text))
               for rows, (_, text) in zip((cn, mu), pipeline.LOOKUPS, strict=True)]
    return publications.lead_versions(est, emp, *lookups)


def lead_export(spark: SparkSession, sf_dir: str, month: str = LATEST_MONTH) -> DataFrame:
    """Write a month's leads to text files by state; return the rows as read back from the files."""
    wh = _warehouse(spark, "export")
    wh.append("leads", history(spark, sf_dir, until=month).where(F.col(MONTH) == month))
    exports.export_month(wh, month)
    return exports.read_export(wh, month)


def load_updated_months(spark: SparkSession, sf_dir: str, as_of: str = LOAD_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Load the staged months updated within the window, oldest first; return their history rows."""
    (ls,) = _tables(spark, sf_dir, "listagens")
    chosen = [r["mes"] for r in manifest.updated_months(ls, as_of, days).orderBy("ordem").collect()]
    est, emp, cn, mu = _registry(spark, sf_dir)
    staged = _staged_months(est)
    missing = [m for m in chosen if m not in staged]
    if missing:
        log.warning("months without staged data, skipped: %s", missing)
    to_load = [m for m in chosen if m in staged]
    first = to_load[0] if to_load else None
    wh = _warehouse(spark, "load")
    pipeline.bulk_backfill(wh, est, emp, cn, mu, [m for m in staged if first is not None and m < first])
    for m in to_load:
        pipeline.month_load(wh, *_one_month(est, emp, cn, mu, m), m)
    return wh.read("leads").where(F.col(MONTH).isin(to_load))


def delivery_ingest(spark: SparkSession, sf_dir: str, month: str = ARCHIVED_MONTH, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Expand a month's archives, read the four families, stage and grow the lookups."""
    wh = _warehouse(spark, "ingest")
    ingest_month(spark, sf_dir, wh, month, encoding=encoding)
    return wh.read("estabelecimentos_raw")


def ingest_month(
    spark: SparkSession, sf_dir: str, wh: Warehouse, month: str, build: bool = False, target: str | None = None,
    allow_partial: bool = False, encoding: str = DEFAULT_ENCODING,
) -> dict:
    """Expand, read and stage one archived month into ``wh`` (and load it fully with ``build``).

    Returns the reject counts per family.  A family without members fails
    before any table is touched, and so does a needed archive that could not
    be expanded, unless ``allow_partial`` accepts loading the rest: history
    rows are insert-only, so a partly loaded month cannot be repaired later.
    """
    target, outcomes = expand_landed(spark, sf_dir, f"ingest-{month}", [month], target)
    ingest.log_failures(outcomes)
    failed = [tuple(r) for r in manifest.failed_needed_archives(outcomes).where(F.col(MONTH) == month).collect()]
    if failed and not allow_partial:
        raise pipeline.IncompleteDeliveryError(f"month {month}: needed archives could not be expanded: {failed}")
    rows = {}
    for family in ("estabelecimentos", "empresas", "cnaes", "municipios"):
        rows[family] = ingest.read_members(spark, outcomes, target, family, encoding)
    counts = {}
    kept = {}
    for family, df in rows.items():
        path = os.path.join(wh.root, "_lidos", month, family)
        seen = Observation(f"lidos_{family}")
        observed = df.observe(seen, F.count(F.lit(1)).alias("registros"), F.count("_bad").alias("rejeitados"))
        observed.write.mode("overwrite").parquet(path)
        counts[family] = seen.get
        log.info("month %s, %s: %s", month, family, counts[family])
        parsed = spark.read.parquet(path)
        if counts[family]["rejeitados"]:
            ingest.log_rejects(parsed)
        kept[family] = parsed.where(F.col("_bad").isNull())
    est = kept["estabelecimentos"]
    emp = kept["empresas"]
    cn = kept["cnaes"].select("codigo", "descricao")
    mu = kept["municipios"].select("codigo", "nome")
    if build:
        pipeline.month_load(wh, est, emp, cn, mu, month)
    else:
        violations = pipeline.month_key_violations(wh, est.limit(0), cn, mu).limit(20).collect()
        if violations:
            raise pipeline.KeyViolationError(f"month {month}: {[tuple(r) for r in violations]}")
        pipeline.stage(wh, est, emp)
        pipeline.load_lookups(wh, cn, mu)
    return counts


def monthly_refresh(
    spark: SparkSession, sf_dir: str, as_of: str = REFRESH_AS_OF, days: int = WINDOW_DAYS, allow_partial: bool = False,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Choose complete, recently updated months; expand, read and load them; return their history rows.

    Months load oldest first; a month whose needed archive is corrupt stops
    the run before that month writes anything (see ``ingest_month``).
    """
    ls, files = _tables(spark, sf_dir, "listagens", "arquivos")
    plan = manifest.refresh_plan(ls, files, as_of, days).orderBy("ordem").collect()
    load = [r["mes"] for r in plan if r["carregar"]]
    skipped = [r["mes"] for r in plan if not r["carregar"]]
    if skipped:
        log.warning("months not loadable now: %s", skipped)
    wh, *_ = _seeded(spark, sf_dir, "refresh", all_months=True)
    for month in load:
        ingest_month(spark, sf_dir, wh, month, build=True, allow_partial=allow_partial, encoding=encoding)
    return wh.read("leads").where(F.col(MONTH).isin(load))


def archived_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole history from the raw archives of several deliveries, up to the first damaged one."""
    (archives,) = _tables(spark, sf_dir, "remessas")
    wh = _warehouse(spark, "archived")
    archived.load_archives(wh, archives, new_run_dir(spark, "remessas"))
    return wh.read("leads")


def failed_month_load(spark: SparkSession, sf_dir: str, month: str = "2025-05", before: str = "2025-02") -> DataFrame:
    """All tables after loading ``before`` and trying ``month``, whose broken keys must leave them as they stood."""
    (archives,) = _tables(spark, sf_dir, "remessas")
    wh = _warehouse(spark, "failed")
    for one in (before, month):
        archived.load_archives(wh, first_publication(archives, one), new_run_dir(spark, "remessas"))
    return archived.table_rows(wh)


# -------------------------------------------------------------------- streaming


def snapshot_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the registry tables as streams until idle, load every delivery once; return the history."""
    from cadastra.streaming.archives import run_until_idle
    from cadastra.streaming.snapshots import apply_landed, start_landing_stream

    wh = Warehouse(spark, new_run_dir(spark, "snapshot_stream"))
    run_until_idle(start_landing_stream(spark, sf_dir, wh, os.path.join(wh.root, "_checkpoint")))
    apply_landed(wh, sf_dir)
    return wh.read("leads")


def archive_stream_expand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream landed archives into their month folders until idle; return all outcome rows."""
    from cadastra.streaming.archives import read_outcomes, run_until_idle, start_archive_stream
    from cadastra.streaming.sources import read_stream

    target = new_run_dir(spark, "archive_stream")
    outcomes = os.path.join(target, "_expansao")
    query = start_archive_stream(read_stream(spark, sf_dir, "pacotes", 1), target, outcomes, os.path.join(target, "_checkpoint"))
    run_until_idle(query)
    return read_outcomes(spark, outcomes)


def load_when_complete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each month as soon as the last archive that its listing expects has landed; return the history."""
    from cadastra.streaming import completeness
    from cadastra.streaming.archives import run_until_idle

    (listings,) = _tables(spark, sf_dir, "listagens")
    est, emp, cn, mu = _registry(spark, sf_dir)
    staged = _staged_months(est)
    wh = _warehouse(spark, "complete")

    def load(month: str) -> None:
        if month in staged:
            pipeline.month_load(wh, *_one_month(est, emp, cn, mu, month), month)
        else:
            ingest_month(spark, sf_dir, wh, month, build=True)

    expected = materialize(manifest.relevant_archives(listings))
    run_until_idle(completeness.start_loading(spark, sf_dir, wh, expected, load, new_run_dir(spark, "checkpoint")))
    completeness.load_whole(wh, expected, load)
    return wh.read("leads")
