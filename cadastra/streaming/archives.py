"""Expand archives as they land: each landed file once, surviving restarts.

The stream's checkpoint records which landed files were processed.  Each
micro-batch writes its outcome rows to a folder named by the batch id, with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it; a bad archive is an outcome row, never a failure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadastra.schemas import EXPANSION_SCHEMA
from cadastra.sources.archives import expand_archive_rows


def start_archive_stream(
    archives: DataFrame, target: str, outcomes: str, checkpoint: str, trigger_once: bool = False
):
    """Start the expansion stream; returns the ``StreamingQuery``."""

    def expand_batch(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.orderBy("modificado_em")
        if ordered.isEmpty():
            return
        (
            expand_archive_rows(ordered, target)
            .write.mode("overwrite")
            .parquet(os.path.join(outcomes, f"lote={batch_id}"))
        )

    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(expand_batch)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    """All outcome rows written so far by the stream."""
    schema = T.StructType(EXPANSION_SCHEMA.fields + [T.StructField("lote", T.LongType(), True)])
    return spark.read.schema(schema).parquet(outcomes).drop("lote")


def run_until_idle(query) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


__all__ = ["start_archive_stream", "read_outcomes", "run_until_idle"]
