"""Registry data as they stood at the time of a user's own records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.schemas import HISTORY_COLUMNS

MONTH = "data_referencia"


def as_known_then(records: DataFrame, history: DataFrame) -> DataFrame:
    """``records`` (with ``cnpj`` and a month ``mes``) and the lead's columns of the latest month at or before ``mes``.

    Every record appears once.  Without such a month, or with a NULL ``cnpj`` or
    ``mes``, the lead's columns are NULL; later months never fill in.

    Each history row holds until the cnpj's next one, so a record meets one row
    at most and nothing has to be reduced after the join.
    """
    following = F.lead(MONTH).over(Window.partitionBy("cnpj").orderBy(MONTH))
    periods = history.select(*HISTORY_COLUMNS, following.alias("_next")).withColumnRenamed("cnpj", "_cnpj")
    holds = (F.col("cnpj") == F.col("_cnpj")) & (F.col(MONTH) <= F.col("mes")) & (F.col("_next").isNull() | (F.col("_next") > F.col("mes")))
    lead_columns = [c for c in HISTORY_COLUMNS if c not in ("cnpj", MONTH)]
    return records.join(periods, holds, "left").select(*records.columns, MONTH, *lead_columns)
