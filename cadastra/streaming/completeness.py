"""Load each month as soon as its delivery is whole, judged by the stored listing.

Landed archives arrive as a stream, in the order in which they landed.  A
month is whole when the last archive that its listing expects has landed with
content.  Months are loaded one by one in the order in which they became
whole, ties by month; that order follows from the landing times alone, not
from how the stream is cut into batches.

Landings and finished months are kept in the warehouse, so a restart goes on
where the last run stopped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.manifest import missing_archives
from cadastra.plans.pipeline import EmptyFamilyError, IncompleteDeliveryError, KeyViolationError
from cadastra.plans.warehouse import Warehouse
from cadastra.streaming.sources import read_stream

log = logging.getLogger(__name__)

RUN = "completos"
LANDINGS = "_chegadas"


def whole_months(expected: DataFrame, landings: DataFrame) -> DataFrame:
    """``mes, completo_em``: months of which every expected archive has landed with content, and when the last did."""
    first = landings.where(F.col("tamanho") > 0).groupBy(F.col("data_referencia").alias("mes"), "nome").agg(F.min("modificado_em").alias("em"))
    archives = expected.select("mes", "nome").distinct().join(first, ["mes", "nome"], "left")
    return archives.groupBy("mes").agg(F.max("em").alias("completo_em"), F.bool_and(F.col("em").isNotNull()).alias("_whole")).where("_whole").drop("_whole")


def load_whole(wh: Warehouse, expected: DataFrame, load: Callable[[str], None], settled_only: bool = False) -> list[str]:
    """Have ``load`` load every whole month that is not loaded yet; return them.

    With ``settled_only``, months that became whole at the very last landing wait,
    as another month may become whole at the same instant.  A month that cannot
    be loaded (broken keys, damaged archives) stays first in line, so nothing
    after it is loaded either.
    """
    landings = wh.spark.read.parquet(wh.path(LANDINGS))
    months = whole_months(expected, landings)
    if settled_only:
        months = months.where(F.col("completo_em") < landings.select(F.max("modificado_em")).scalar())
    done, loaded = wh.finished_months(RUN), []
    for (month,) in months.orderBy("completo_em", "mes").select("mes").collect():
        if month in done:
            continue
        try:
            load(month)
        except (KeyViolationError, EmptyFamilyError, IncompleteDeliveryError) as problem:
            log.error("loading stops at month %s: %s", month, problem)
            return loaded
        wh.mark_finished(month, RUN)
        loaded.append(month)
    for month, names in missing_archives(expected, landings).groupBy("mes").agg(F.sort_array(F.collect_set("nome"))).orderBy("mes").collect():
        log.warning("month %s waits for %s", month, names)
    return loaded


def start_loading(
    spark: SparkSession, folder: str, wh: Warehouse, expected: DataFrame, load: Callable[[str], None], checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start following the landed archives listed in ``folder``; returns the ``StreamingQuery``.

    ``load_whole`` after the stream loads months that became whole at its last landing.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        # Overwritten when a batch is repeated after a restart.
        batch.write.mode("overwrite").parquet(f"{wh.path(LANDINGS)}/lote={batch_id}")
        load_whole(wh, expected, load, settled_only=True)

    wh.setup()
    landed = read_stream(spark, folder, "arquivos", max_files_per_trigger).select("data_referencia", "nome", "tamanho", "modificado_em")
    return landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land).start()
