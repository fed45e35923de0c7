"""Reports over the staged deliveries and the snapshot history.

All are aggregations written so that a hot key (one company root holds a
large share of all rows) is reduced map-side before any shuffle: plain
``groupBy`` aggregates combine partially per task, distinct counts go
through Spark's two-phase distinct rewrite, and per-establishment windows
run after the rows are reduced to one per (id, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.columns import active
from cadastra.operators.common import bounded_broadcast, null_safe_differs
from cadastra.operators.months import month_sequence, sequence_of
from cadastra.schemas import ESTABLISHMENT_FIELDS, ESTABLISHMENT_KEY, LEAD_COLUMNS

MONTH = "data_referencia"

# Lead attributes compared between consecutive snapshots, in table order.
TRACKED_LEAD_COLUMNS = [c for c in LEAD_COLUMNS if c != "cnpj"]


def count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# --------------------------------------------------------------- history reports


def leads_per_uf_month(history: DataFrame) -> DataFrame:
    """Leads per (month, state); states group exactly as stored, NULL its own group."""
    return history.groupBy(MONTH, "uf").agg(F.count(F.lit(1)).alias("leads"))


def market_size(history: DataFrame) -> DataFrame:
    """Leads, and leads with an e-mail or phone, per (month, state, town, activity)."""
    return history.groupBy(MONTH, "uf", "municipio_nome", "cnae").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("email").alias("com_email"),
        F.count("telefone").alias("com_telefone"),
    )


def contact_coverage(history: DataFrame) -> DataFrame:
    """Per (month, state): leads with an e-mail, a phone, both, and the share with either."""
    has_email = F.col("email").isNotNull()
    has_phone = F.col("telefone").isNotNull()
    return (
        history.groupBy(MONTH, "uf")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            count_if(has_email).alias("com_email"),
            count_if(has_phone).alias("com_telefone"),
            count_if(has_email & has_phone).alias("com_ambos"),
            count_if(has_email | has_phone).alias("_algum"),
        )
        .withColumn("fracao_contato", F.col("_algum") / F.col("leads"))
        .drop("_algum")
    )


def membership_changes(history: DataFrame, months: list[str] | None = None) -> DataFrame:
    """cnpjs that enter or leave the history between consecutive months.

    For month M after the earliest and P the month before it: 'entrada' when
    the cnpj is only in M, 'saida' when only in P.  ``months`` are the
    history's months in order, if known.
    """
    w = Window.partitionBy("cnpj").orderBy(MONTH)
    rows = history.select(MONTH, "cnpj").join(F.broadcast(sequence_of(history, months)), MONTH)
    entered = F.col("anterior").isNotNull() & null_safe_differs(F.lag(MONTH).over(w), F.col("anterior"))
    left = F.col("seguinte").isNotNull() & null_safe_differs(F.lead(MONTH).over(w), F.col("seguinte"))
    changes = F.array(
        F.when(entered, F.struct(F.col(MONTH).alias("mes"), F.lit("entrada").alias("mudanca"))),
        F.when(left, F.struct(F.col("seguinte").alias("mes"), F.lit("saida").alias("mudanca"))),
    )
    return (
        rows.select("cnpj", changes.alias("_mudancas"))
        .select("cnpj", F.explode(F.array_compact("_mudancas")).alias("m"))
        .select(F.col("m.mes").alias(MONTH), "cnpj", "m.mudanca")
    )


def field_changes(
    history: DataFrame, columns: list[str] = TRACKED_LEAD_COLUMNS, months: list[str] | None = None
) -> DataFrame:
    """Attributes that changed for cnpjs present in two consecutive months.

    One row per (month, cnpj, column) with the earlier and the new value;
    NULL equals NULL and differs from any string.
    """
    seq = F.broadcast(sequence_of(history, months))
    w = Window.partitionBy("cnpj").orderBy(MONTH)
    rows = history.select(MONTH, "cnpj", *columns).join(seq, MONTH)
    rows = rows.select(
        MONTH,
        "cnpj",
        "anterior",
        F.lag(MONTH).over(w).alias("_mes_antes"),
        *[F.col(c) for c in columns],
        *[F.lag(c).over(w).alias(f"_antes_{c}") for c in columns],
    ).where(F.col("_mes_antes") == F.col("anterior"))
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("coluna"), F.col(f"_antes_{c}").alias("valor_anterior"), F.col(c).alias("valor_novo"))
            for c in columns
        ]
    )
    return (
        rows.select(MONTH, "cnpj", F.explode(pairs).alias("p"))
        .select(MONTH, "cnpj", "p.coluna", "p.valor_anterior", "p.valor_novo")
        .where(null_safe_differs(F.col("valor_anterior"), F.col("valor_novo")))
    )


def validity_periods(history: DataFrame, months: list[str] | None = None) -> DataFrame:
    """One row for as long as a lead stays present and unchanged over successive history months.

    Output: the lead columns, ``valido_de``, ``valido_ate`` (NULL while the
    period reaches the newest month) and ``meses``.  Repeating each row for the
    months it covers restores the history.  ``months`` as in ``membership_changes``.
    """
    w = Window.partitionBy("cnpj").orderBy(MONTH)
    values = F.struct(*TRACKED_LEAD_COLUMNS)
    goes_on = F.lag(MONTH).over(w).eqNullSafe(F.col("anterior")) & F.lag(values).over(w).eqNullSafe(values)
    rows = history.join(F.broadcast(sequence_of(history, months)), MONTH).withColumn("_inicio", F.when(~goes_on, F.col(MONTH)))
    periods = rows.withColumn("valido_de", F.last("_inicio", ignorenulls=True).over(w))
    return periods.groupBy("cnpj", "valido_de").agg(
        *[F.max(c).alias(c) for c in TRACKED_LEAD_COLUMNS],
        F.max_by(F.when(F.col("seguinte").isNotNull(), F.col(MONTH)), F.col(MONTH)).alias("valido_ate"),
        F.count(F.lit(1)).alias("meses"),
    ).select(*LEAD_COLUMNS, "valido_de", "valido_ate", "meses")


# ----------------------------------------------------------- delivery reports


def orphan_establishments(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Roots with active establishment rows but no company row in the same month.

    Rows are first reduced to one per (month, id) with a count, so the anti
    join shuffles distinct ids, not raw rows; a NULL root never matches.
    """
    ids = (
        establishments.where(active())
        .groupBy(MONTH, *ESTABLISHMENT_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roots = companies.select(MONTH, "cnpj_basico").where(F.col("cnpj_basico").isNotNull()).distinct()
    return (
        ids.join(roots, [MONTH, "cnpj_basico"], "left_anti")
        .groupBy(MONTH, "cnpj_basico")
        .agg(F.count(F.lit(1)).alias("estabelecimentos"), F.sum("n").cast("bigint").alias("linhas"))
    )


def duplicate_keys(establishments: DataFrame) -> DataFrame:
    """Ids delivered more than once in a month: row count and distinct versions (NULLs equal).

    A version is known by the SHA-256 of its fields, so the shuffle carries ids
    and digests instead of whole rows.
    """
    others = [c for c in ESTABLISHMENT_FIELDS if c not in ESTABLISHMENT_KEY]
    version = F.unhex(F.sha2(F.to_json(F.struct(*others)), 256))
    versions = establishments.groupBy(MONTH, *ESTABLISHMENT_KEY, version.alias("_versao")).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(MONTH, *ESTABLISHMENT_KEY)
        .agg(F.sum("n").cast("bigint").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
        .where(F.col("linhas") >= 2)
    )


def status_transitions(establishments: DataFrame) -> DataFrame:
    """Ids per (month, status before, status after) between consecutive staged months.

    An id's status in a month is the largest status among its rows; a missing
    id has status NULL.  Only changes (NULL-safe) are counted, so appearances
    and disappearances show as NULL on one side.
    """
    status = establishments.groupBy(MONTH, *ESTABLISHMENT_KEY).agg(F.max("situacao_cadastral").alias("situacao"))
    w = Window.partitionBy(*ESTABLISHMENT_KEY).orderBy(MONTH)
    seq = F.broadcast(month_sequence(establishments))
    rows = status.join(seq, MONTH).select(
        "*",
        F.lag(MONTH).over(w).alias("_mes_antes"),
        F.lag("situacao").over(w).alias("_antes"),
        F.lead(MONTH).over(w).alias("_mes_depois"),
    )
    arrived = rows.where(F.col("anterior").isNotNull()).select(
        MONTH,
        F.when(F.col("_mes_antes") == F.col("anterior"), F.col("_antes")).alias("de"),
        F.col("situacao").alias("para"),
    )
    gone = rows.where(
        F.col("seguinte").isNotNull() & null_safe_differs(F.col("_mes_depois"), F.col("seguinte"))
    ).select(F.col("seguinte").alias(MONTH), F.col("situacao").alias("de"), F.lit(None).cast("string").alias("para"))
    changes = arrived.unionByName(gone)
    return (
        changes.where(null_safe_differs(F.col("de"), F.col("para")))
        .groupBy(MONTH, "de", "para")
        .agg(F.count(F.lit(1)).alias("estabelecimentos"))
    )


def branch_counts(establishments: DataFrame) -> DataFrame:
    """Per (month, root): distinct active branches (ordem, dv; NULLs equal) and distinct states."""
    rows = establishments.where(active())
    return rows.groupBy(MONTH, "cnpj_basico").agg(
        F.countDistinct(F.struct("cnpj_ordem", "cnpj_dv")).alias("filiais_ativas"),
        F.countDistinct("uf").alias("ufs"),
    )


def unmatched_codes(establishments: DataFrame, dim_cnae: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """Codes used by active rows that the lookups (as of each month) do not know, NULL included.

    Rows are counted per (month, code) first; only those small aggregates
    meet the lookups.
    """
    rows = establishments.where(active())

    def missing(code: str, lookup: DataFrame, table: str) -> DataFrame:
        counts = rows.groupBy(MONTH, F.col(code).alias("codigo")).agg(F.count(F.lit(1)).alias("linhas"))
        lk = bounded_broadcast(lookup.select(F.col("codigo").alias("_codigo"), "desde"))
        known = counts.join(lk, (F.col("codigo") == F.col("_codigo")) & (F.col("desde") <= F.col(MONTH)), "left_anti")
        return known.select(F.lit(table).alias("tabela"), MONTH, "codigo", "linhas")

    return missing("cnae_fiscal_principal", dim_cnae, "cnae").unionByName(missing("municipio", dim_municipio, "municipio"))


def name_collisions(municipios: DataFrame) -> DataFrame:
    """Municipality names held by two or more codes in a month, with the sorted codes."""
    return (
        municipios.where(F.col("nome").isNotNull() & F.col("codigo").isNotNull())
        .groupBy(MONTH, "nome")
        .agg(F.array_sort(F.collect_set("codigo")).alias("codigos"))
        .where(F.size("codigos") >= 2)
    )


def month_load_report(establishments: DataFrame, history: DataFrame) -> DataFrame:
    """Per month of ``establishments``: delivered and active rows, leads, and leads missing each joined attribute."""
    volumes = establishments.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("linhas_estabelecimentos"), count_if(active()).alias("linhas_ativas")
    )
    gaps = history.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("leads"),
        count_if(F.col("razao_social").isNull()).alias("sem_razao_social"),
        count_if(F.col("cnae_descricao").isNull()).alias("sem_cnae_descricao"),
        count_if(F.col("municipio_nome").isNull()).alias("sem_municipio_nome"),
        count_if(F.col("telefone").isNull()).alias("sem_telefone"),
    )
    counted = [c for c in gaps.columns if c != MONTH]
    return volumes.join(gaps, MONTH, "left").select(MONTH, "linhas_estabelecimentos", "linhas_ativas", *(
        F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counted))
