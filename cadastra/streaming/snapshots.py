"""Keep the snapshot history current as deliveries arrive.

The four registry tables are read as streams and unioned by name into one
wide stream (columns a family lacks are NULL) tagged with the family.  The
stream only lands rows in an inbox inside the warehouse: one folder per batch
id, partitioned by family and month and overwritten on replay, with a small log
of the deliveries that each batch carried.

``apply_landed`` then loads the landed deliveries in publication order, each as
a month load:

* a delivery is one (month, publication) of establishment rows;
* its companies are the month's company rows of the latest publication at
  or before it (a republication of establishments alone keeps the
  month's company delivery);
* the lookups are loaded only with a month's first publication.

A delivery may arrive in many files and batches, and stored history rows are
never updated.  So nothing in the stream itself says that a delivery is whole:
the caller does, by calling ``apply_landed`` for the publications that have
arrived in full.  Each applied delivery is recorded with the last batch that
brought rows for it.  A restart does not apply it twice; if rows arrive for it
later after all, the next call applies it again, which adds the leads not yet
stored.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.plans import pipeline
from cadastra.plans.warehouse import Warehouse
from cadastra.sources.registry import read_table
from cadastra.streaming.sources import read_stream

FAMILIES = ("estabelecimentos", "empresas", "cnaes", "municipios")
RUN = "stream"
# Months that a task can write side by side; rows of further ones are sorted.
OPEN_FILES = 16


def delivery_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four registry streams as one, by column name, with ``familia`` naming each row's table."""
    out = None
    for family in FAMILIES:
        s = read_stream(spark, folder, family, max_files_per_trigger).withColumn("familia", F.lit(family))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def _inbox(wh: Warehouse) -> str:
    return os.path.join(wh.root, "_entrada")


def _log(wh: Warehouse) -> str:
    return os.path.join(wh.root, "_entregas")


def land(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to the inbox and record which deliveries it carried.

    The inbox is partitioned by family and month, so a delivery's rows are
    read back by partition pruning; the delivery log holds one row per
    (family, month, publication) and stays tiny.  Both writes are keyed by
    the batch id and overwrite, so a replayed batch replaces its own output.
    """
    path = os.path.join(_inbox(wh), f"lote={batch_id}")
    # Else each task sorts its whole rows by folder first.  The setting stays within the stream's own session.
    batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
    batch.write.mode("overwrite").partitionBy("familia", "data_referencia").parquet(path)
    landed = wh.spark.read.parquet(path)
    (
        landed.select("familia", "data_referencia", "publicado_em")
        .distinct()
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(os.path.join(_log(wh), f"lote={batch_id}"))
    )


def _family_rows(wh: Warehouse, family: str, schema, month: str) -> DataFrame:
    rows = wh.spark.read.parquet(_inbox(wh)).where((F.col("familia") == family) & (F.col("data_referencia") == month))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def apply_landed(wh: Warehouse, folder: str, until: dt.datetime | None = None) -> list[str]:
    """Load the landed deliveries published at or before ``until`` (default: all) that are not loaded yet.

    ``folder`` holds the registry tables, for their schemas.  Returns the
    months loaded, in order; a month published twice is listed twice.
    """
    schemas = {f: read_table(wh.spark, folder, f).schema for f in FAMILIES}
    log = wh.spark.read.parquet(_log(wh))
    if until is not None:
        log = log.where(F.col("publicado_em").isNull() | (F.col("publicado_em") <= F.lit(until)))
    landed = [
        tuple(r)
        for r in log.groupBy("familia", F.col("data_referencia").cast("string"), F.unix_micros("publicado_em"))
        .agg(F.max("lote"))
        .collect()
    ]
    deliveries = sorted((micros, month) for family, month, micros, _ in landed if family == "estabelecimentos")
    done = wh.finished_months(RUN)
    applied: list[str] = []
    for micros, month in deliveries:
        first = micros == min(m for m, other in deliveries if other == month)
        batches = [
            batch
            for family, other, published, batch in landed
            if other == month
            and (
                published == micros
                if family == "estabelecimentos"
                else published <= micros
                if family == "empresas"
                else first
            )
        ]
        key, published = f"{month}@{micros}@{max(batches)}", F.timestamp_micros(F.lit(micros))
        if key in done:
            continue
        rows = {f: _family_rows(wh, f, schemas[f], month) for f in FAMILIES}
        companies = rows["empresas"].where(F.col("publicado_em") <= published)
        latest = companies.select(F.max("publicado_em")).scalar()
        pipeline.month_load(
            wh,
            rows["estabelecimentos"].where(F.col("publicado_em") == published),
            companies.where(F.col("publicado_em") == latest),
            rows["cnaes"],
            rows["municipios"],
            month,
            load_lookup_rows=first,
            allow_empty_companies=not first,
        )
        wh.mark_finished(key, RUN)
        applied.append(month)
    return applied


def start_landing_stream(
    spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Start landing the registry tables in ``folder`` as they grow; returns the ``StreamingQuery``."""
    wh.setup()
    return (
        delivery_stream(spark, folder, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: land(wh, batch, batch_id))
        .start()
    )
