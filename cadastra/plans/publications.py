"""What was known about each month's leads after every publication.

A month can be published again with corrections.  An analysis made before
that can only be repeated on the leads as they were known on its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.leads import MONTH, active_rows, build_leads, lead_months
from cadastra.plans.pipeline import KeyViolationError
from cadastra.schemas import ESTABLISHMENT_KEY, LEAD_COLUMNS
from cadastra.sources.registry import publication_list, versions_in_force


def lead_versions(establishments: DataFrame, companies: DataFrame, dim_cnae: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """One row for as long as a month's lead was known with the same values.

    Output: the lead columns, ``data_referencia``, ``conhecido_de`` (the first
    publication after which the lead was so) and ``conhecido_ate`` (the one that
    changed or removed it; NULL if it still holds).  Raises
    ``KeyViolationError`` if ids of active rows are missing or ambiguous after
    any publication.
    """
    spark = establishments.sparkSession
    published: dict[str, list[int]] = {}
    for month, instant in sorted({*publication_list(establishments), *publication_list(companies)}):
        published.setdefault(month, []).append(instant)
    states = [(m, f"{m}#{i}", i, at, after) for m, all_ in published.items() for i, (at, after) in enumerate(zip(all_, [*all_[1:], None], strict=True))]
    known = spark.createDataFrame(states, f"{MONTH} string, estado string, ordem int, de long, ate long")

    def in_force(rows: DataFrame, key: list[str]) -> DataFrame:
        # Each state of a month is built like a month of its own.
        return versions_in_force(rows, key, known).drop(MONTH).withColumnRenamed("estado", MONTH)

    rows = active_rows(in_force(establishments, ESTABLISHMENT_KEY))
    broken = sorted(state for state, sound in lead_months(rows).items() if not sound)
    if broken:
        raise KeyViolationError(f"a cnpj is missing or ambiguous after these publications (month#number): {broken}")
    leads = build_leads(rows, in_force(companies, ["cnpj_basico"]), dim_cnae, dim_municipio)
    seen = leads.withColumnRenamed(MONTH, "estado").join(F.broadcast(known), "estado")

    by_lead = Window.partitionBy(MONTH, "cnpj").orderBy("ordem")
    values = F.struct(*(c for c in LEAD_COLUMNS if c != "cnpj"))
    goes_on = (F.lag("ordem").over(by_lead) == F.col("ordem") - 1) & F.lag(values).over(by_lead).eqNullSafe(values)
    runs = seen.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_lead))
    return runs.groupBy(MONTH, "cnpj", "_run").agg(
        *(F.first(c).alias(c) for c in LEAD_COLUMNS if c != "cnpj"),
        F.timestamp_micros(F.min("de")).alias("conhecido_de"),
        F.timestamp_micros(F.max_by("ate", "ordem")).alias("conhecido_ate"),
    ).select(*LEAD_COLUMNS, MONTH, "conhecido_de", "conhecido_ate")
