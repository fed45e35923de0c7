"""A search for one id reads no rows of months that do not hold it."""

import os

from pyspark.sql import functions as F

from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import HISTORY_COLUMNS


def _rows_read(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_absent_ids_read_no_rows(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.setup()
    even = F.lpad(F.col("id").cast("string"), 14, "0")
    columns = {"cnpj": even, "data_referencia": F.lit("2024-01")}
    leads = spark.range(0, 100_000, 2).select(*(columns.get(c, F.lit(None).cast("string")).alias(c) for c in HISTORY_COLUMNS))
    wh.append("leads", leads)
    assert _rows_read(wh.read("leads").where(F.col("cnpj") == f"{50_000:014}")) > 0
    assert _rows_read(wh.read("leads").where(F.col("cnpj") == f"{50_001:014}")) == 0
