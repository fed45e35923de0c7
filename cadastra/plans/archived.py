"""Load the lead history straight from the raw archives of monthly deliveries.

A delivery is all archives of one month and publication instant.  Deliveries
load in publication order, each as a month load.  A republication may bring
only some of the file families; the others come from the month's latest earlier
delivery that has them.  The run stops, with nothing of that delivery written,
at the first one that lacks a family altogether, breaks a key, or has a needed
archive that does not unpack completely.  Loads are idempotent: a second run
over the same archives adds nothing.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.manifest import failed_needed_archives
from cadastra.plans import ingest, pipeline
from cadastra.plans.warehouse import APPENDED, REPLACED, Warehouse
from cadastra.sources.csv_families import FAMILIES
from cadastra.sources.registry import publication_list

log = logging.getLogger(__name__)


def read_delivery(archives: DataFrame, target: str) -> dict[str, DataFrame]:
    """Unpack one delivery's archives under ``target`` and parse the families that it has.

    Members are decoded as their archive's ``codificacao`` says.
    """
    spark = archives.sparkSession
    outcomes = ingest.expand(spark, archives, target)
    ingest.log_failures(outcomes)
    failed = [tuple(r) for r in failed_needed_archives(outcomes).collect()]
    if failed:
        raise pipeline.IncompleteDeliveryError(f"needed archives could not be expanded: {failed}")
    encoded = archives.groupBy("codificacao").agg(F.collect_set("nome")).collect()
    families = {}
    for family in FAMILIES:
        parts = []
        for encoding, names in encoded:
            try:
                parts.append(ingest.read_members(spark, outcomes.where(F.col("arquivo").isin(names)), target, family, encoding))
            except FileNotFoundError:
                continue
        if parts:
            parsed = ingest.parse_once(reduce(DataFrame.unionByName, parts), os.path.join(target, "_lidos", family))
            ingest.log_rejects(parsed)
            families[family] = ingest.family_records(parsed, family)
    return families


def load_archives(wh: Warehouse, archives: DataFrame, target: str) -> list[str]:
    """Load all deliveries in ``archives``; return the months loaded, in order.

    ``archives`` holds ``nome, data_referencia, publicado_em, codificacao,
    conteudo``; their members are unpacked under ``target``, a new folder.
    """
    wh.setup()
    loaded: list[str] = []
    known: dict[str, dict[str, DataFrame]] = {}
    for month, micros in sorted(publication_list(archives), key=lambda delivery: delivery[::-1]):
        chosen = archives.where((F.col("data_referencia") == month) & (F.unix_micros("publicado_em") == micros))
        try:
            families = known.get(month, {}) | read_delivery(chosen, os.path.join(target, f"{month}-{micros}"))
            lacking = [f for f in FAMILIES if f not in families]
            if lacking:
                raise pipeline.EmptyFamilyError(f"no files of {lacking}")
            pipeline.month_load(wh, *[families[f] for f in FAMILIES], month)
        except (pipeline.IncompleteDeliveryError, pipeline.EmptyFamilyError, pipeline.KeyViolationError) as problem:
            log.error("loads stopped at the delivery of %s, publication %d: %s", month, micros, problem)
            break
        known[month] = families
        loaded.append(month)
    return loaded


def table_rows(wh: Warehouse) -> DataFrame:
    """All rows of all warehouse tables: ``tabela`` and ``valores``, the values in column order."""
    tables = [
        wh.read(table).select(F.lit(table).alias("tabela"), F.array(*schema.fieldNames()).alias("valores"))
        for table, schema in (REPLACED | APPENDED).items()
    ]
    return reduce(DataFrame.unionByName, tables)
