"""Months load when their last expected archive has landed, in the order in which they became whole."""

import os
from datetime import datetime

from cadastra.plans.pipeline import KeyViolationError
from cadastra.plans.warehouse import Warehouse
from cadastra.session import new_run_dir
from cadastra.streaming.archives import run_until_idle
from cadastra.streaming.completeness import load_whole, start_loading

# Month "c" waits for an archive that only landed empty; "e" is not listed.
EXPECTED = [("a", "1.zip"), ("a", "2.zip"), ("b", "1.zip"), ("c", "1.zip"), ("c", "2.zip"), ("d", "1.zip")]
LANDINGS = [("a", "1.zip", 5, 1), ("b", "1.zip", 0, 2), ("e", "1.zip", 5, 2), ("c", "1.zip", 5, 3), ("c", "2.zip", 0, 3), ("d", "1.zip", 5, 4),
            ("b", "1.zip", 7, 5), ("a", "2.ZIP", 5, 5), ("a", "2.zip", 5, 6), ("a", "2.zip", 5, 7)]


def _run(spark, scratch, name, cuts, broken=()):
    """Months in the order of their loads, with landings written as files that end at ``cuts``."""
    folder, loads = os.path.join(scratch, name), []
    wh, checkpoint = Warehouse(spark, os.path.join(folder, "wh")), new_run_dir(spark, "checkpoint")
    expected = spark.createDataFrame(EXPECTED, "mes string, nome string")

    def load(month):
        if month in broken:
            raise KeyViolationError(month)
        loads.append(month)

    for start, stop in zip([0, *cuts], [*cuts, len(LANDINGS)], strict=True):
        rows = [(m, n, size, datetime(2024, 1, day)) for m, n, size, day in LANDINGS[start:stop]]
        df = spark.createDataFrame(rows, "data_referencia string, nome string, tamanho long, modificado_em timestamp")
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "arquivos.parquet"))
        # Each turn is a restart from the same checkpoint.
        run_until_idle(start_loading(spark, folder, Warehouse(spark, wh.root), expected, load, checkpoint))
    load_whole(wh, expected, load)
    load_whole(wh, expected, load)
    return loads


def test_order_follows_from_the_landings_alone(spark, scratch):
    assert _run(spark, scratch, "once", []) == ["d", "b", "a"]
    assert _run(spark, scratch, "cut", [1, 4, 7, 9]) == ["d", "b", "a"]


def test_a_broken_month_holds_up_later_ones(spark, scratch):
    assert _run(spark, scratch, "broken", [6], broken=("b",)) == ["d"]
