"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups above this many rows are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_ROWS = 2_000_000

# Sorts after every real month string, for "no month" in comparisons.
NO_MONTH = "￿"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Activity and municipality lookups are small and fixed in size, but the
    check keeps a malformed delivery from broadcasting an unbounded table;
    beyond the bound the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    For small derived tables (lookups as loaded) that several joins and
    checks read: they are computed once instead of once per use.
    """
    from cadastra.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def together(*actions: Callable[[], Any], at_once: int = 4) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order.

    A small action, or the last tasks of a large one, leaves most cores idle;
    the others use them.  All have ended when this returns or raises.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(action) for action in actions]
    return [r.result() for r in running]


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and different from any string."""
    return ~a.eqNullSafe(b)


def stop_at_first_bad(df: DataFrame, flags: DataFrame, column: str = "data_referencia") -> DataFrame:
    """Keep rows of months before the first month flagged bad.

    ``flags`` holds ``(month, _bad)`` rows, any number per month.  They are
    reduced to one row per month (a handful of rows), a running "any bad so
    far" is taken in month order, and the surviving months are broadcast
    into a semi join.  When ``flags`` is derived from ``df`` itself, both
    uses share one shuffle (exchange reuse), so the data is aggregated once.
    """
    per_month = flags.groupBy(column).agg(F.max("_bad").alias("_bad"))
    upto = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    ok = per_month.coalesce(1).select(column, F.max("_bad").over(upto).alias("_stop")).where(~F.col("_stop"))
    return df.join(F.broadcast(ok.select(column)), column, "left_semi")
