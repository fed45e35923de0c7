"""Month sequences: the previous and next month of each month present in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONTH = "data_referencia"


def month_sequence(df: DataFrame) -> DataFrame:
    """``(data_referencia, anterior, seguinte)`` for every distinct month of ``df``.

    The distinct months are a handful of rows, so the ordering window runs on
    that tiny set; callers broadcast the result.
    """
    w = Window.orderBy(MONTH)
    return (
        df.select(MONTH)
        .distinct()
        .coalesce(1)
        .select(MONTH, F.lag(MONTH).over(w).alias("anterior"), F.lead(MONTH).over(w).alias("seguinte"))
    )


def sequence_of(df: DataFrame, months: list[str] | None) -> DataFrame:
    """``month_sequence`` of ``df``, from its distinct ``months`` if they are known already."""
    if months is None:
        return month_sequence(df)
    rows = list(zip(months, [None, *months], [*months[1:], None]))
    return df.sparkSession.createDataFrame(rows, f"{MONTH} string, anterior string, seguinte string")
