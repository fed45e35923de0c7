"""Lead build: one consolidated row per active establishment.

For each month, active establishment rows (status exactly '02') are paired
with every company row of the same root, the activity description of their
main code and the municipality name of their code.  Rows that share an
establishment id collapse into one lead; every column is the largest
non-NULL value over the group (binary string order), taken independently, so
one lead may combine values of different source rows.

Plan shape, chosen for very large months:

* lookups are small and fixed in size: broadcast (after a size check) and
  joined row by row, before any shuffle;
* establishments aggregate by (month, cnpj) with map-side partial
  aggregation, so a hot key costs one row per map task in the shuffle;
* companies are reduced to one row per (month, root) before the join, so
  duplicate company rows never fan establishments out; the remaining join is
  many-to-one and AQE splits a skewed root across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.columns import active, cnpj, phone
from cadastra.operators.common import bounded_broadcast
from cadastra.schemas import (
    ESTABLISHMENT_KEY,
    HISTORY_COLUMNS,
    LEAD_COLUMNS,
    STAGED_ESTABLISHMENT_COLUMNS,
)

MONTH = "data_referencia"


def active_rows(establishments: DataFrame) -> DataFrame:
    """Establishment rows with the active status, compared exactly."""
    return establishments.where(active())


def stage_companies(companies: DataFrame, legacy_swap: bool = False) -> DataFrame:
    """Company rows projected to the staged columns, each bound to the field of its name.

    ``legacy_swap=True`` reproduces snapshots written by a positional insert
    that stored the legal form under ``porte_empresa`` and the size class
    under ``natureza_juridica``.
    """
    porte, natureza = ("natureza_juridica", "porte_empresa") if legacy_swap else ("porte_empresa", "natureza_juridica")
    extra = [MONTH] if MONTH in companies.columns else []
    return companies.select(
        "cnpj_basico",
        "razao_social",
        F.col(porte).alias("porte_empresa"),
        F.col(natureza).alias("natureza_juridica"),
        *extra,
    )


def stage_establishments(establishments: DataFrame) -> DataFrame:
    """Establishment rows projected to the 12 staged columns (plus the month when present)."""
    extra = [MONTH] if MONTH in establishments.columns else []
    return establishments.select(*STAGED_ESTABLISHMENT_COLUMNS, *extra)


def _lookup_join(rows: DataFrame, lookup: DataFrame, code: str, text: str, alias: str) -> DataFrame:
    """Left join of a lookup on its code; a lookup with ``desde`` is taken as of each row's month."""
    cols = ["codigo", text] + (["desde"] if "desde" in lookup.columns else [])
    lk = bounded_broadcast(lookup.select(*cols).withColumnRenamed(text, alias).withColumnRenamed("codigo", f"_{alias}_codigo"))
    cond = rows[code] == lk[f"_{alias}_codigo"]
    if "desde" in cols:
        lk = lk.withColumnRenamed("desde", f"_{alias}_desde")
        cond = (rows[code] == lk[f"_{alias}_codigo"]) & (lk[f"_{alias}_desde"] <= rows[MONTH])
    return rows.join(lk, cond, "left").drop(f"_{alias}_codigo", f"_{alias}_desde")


def enrich_cnae(rows: DataFrame, dim_cnae: DataFrame) -> DataFrame:
    """Attach ``cnae_descricao``: the stored text of the code equal to ``cnae_fiscal_principal``."""
    return _lookup_join(rows, dim_cnae, "cnae_fiscal_principal", "descricao", "cnae_descricao")


def enrich_municipio(rows: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """Attach ``municipio_nome``: the stored name of the code equal to ``municipio``."""
    return _lookup_join(rows, dim_municipio, "municipio", "nome", "municipio_nome")


def enrich_company(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Pair each row with every company row of equal root (and month); unmatched rows stay.

    Duplicate company rows repeat the establishment row, as a plain left join does.
    """
    keys = ["cnpj_basico"] + ([MONTH] if MONTH in rows.columns and MONTH in companies.columns else [])
    emp = companies.select(*keys, "razao_social", "porte_empresa", "natureza_juridica")
    return rows.join(emp, keys, "left")


def _company_summary(companies: DataFrame, with_month: bool) -> DataFrame:
    keys = ([MONTH] if with_month else []) + ["cnpj_basico"]
    return (
        companies.where(F.col("cnpj_basico").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("razao_social").alias("razao_social"),
            F.max("porte_empresa").alias("porte_empresa"),
            F.max("natureza_juridica").alias("natureza_juridica"),
        )
    )


def consolidate(rows: DataFrame) -> DataFrame:
    """Collapse enriched active rows to one row per (month, establishment id).

    NULL id parts group together, as in SQL grouping; ``cnpj`` is the three
    parts concatenated as stored (NULL when any part is).  ``cnpj_basico`` is
    kept for the company join.
    """
    keys = ([MONTH] if MONTH in rows.columns else []) + ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max("nome_fantasia").alias("nome_fantasia"),
            F.max("municipio_nome").alias("municipio_nome"),
            F.max("uf").alias("uf"),
            F.max("cnae_fiscal_principal").alias("cnae"),
            F.max("cnae_descricao").alias("cnae_descricao"),
            F.max("correio_eletronico").alias("email"),
            F.max(phone()).alias("telefone"),
        )
        .withColumn("cnpj", cnpj())
    )


def lead_months(rows: DataFrame) -> dict[str, bool]:
    """The months of active rows, each with whether its lead keys are sound.

    A key is broken when a cnpj is NULL or made by two different id triples.
    The latter needs a triple whose parts have unusual lengths, so one pass
    without a shuffle settles the usual month, and otherwise only the ids that
    such triples make are compared.
    """
    parts = dict(zip(ESTABLISHMENT_KEY, (8, 4, 2), strict=True))
    unusual = F.lit(False)
    for part, length in parts.items():
        unusual |= F.length(part) != length
    seen = rows.groupBy(MONTH).agg(F.bool_or(cnpj().isNull()), F.bool_or(unusual)).collect()
    sound = {month: not missing for month, missing, _ in seen}
    doubtful = [month for month, _, odd in seen if odd]
    if doubtful:
        keys = rows.where(F.col(MONTH).isin(doubtful)).select(MONTH, *parts, cnpj().alias("cnpj"))
        triple = F.struct(*parts)
        ambiguous = (
            keys.join(bounded_broadcast(keys.where(unusual).select(MONTH, "cnpj").distinct()), [MONTH, "cnpj"], "left_semi")
            .groupBy(MONTH, "cnpj")
            .agg((F.min(triple) != F.max(triple)).alias("_dup"))
            .where("_dup")
        )
        sound |= {r[0]: False for r in ambiguous.select(MONTH).distinct().collect()}
    return sound


def build_leads(
    establishments: DataFrame,
    companies: DataFrame,
    dim_cnae: DataFrame,
    dim_municipio: DataFrame,
    legacy_swap: bool = False,
) -> DataFrame:
    """Leads from establishment and company rows and the two lookups.

    Works on one month (staging tables without a month column) or on many at
    once (inputs carrying ``data_referencia``; lookups may then carry
    ``desde`` and are applied as of each month).  The output has the lead
    columns, plus ``data_referencia`` when the input had it.  Keys are not
    checked here: loaders validate them before writing (``lead_months``).
    """
    with_month = MONTH in establishments.columns
    rows = active_rows(stage_establishments(establishments))
    rows = enrich_municipio(enrich_cnae(rows, dim_cnae), dim_municipio)
    grouped = consolidate(rows)
    emp = _company_summary(stage_companies(companies, legacy_swap), with_month and MONTH in companies.columns)
    join_keys = ([MONTH] if with_month else []) + ["cnpj_basico"]
    out = HISTORY_COLUMNS if with_month else LEAD_COLUMNS
    return grouped.join(emp, join_keys, "left").select(*out)
