"""A whole month's leads as text files by state.

Files are UTF-8 with a header line, ``;`` between fields and quoted texts.
NULL is nothing between separators; an empty text is ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.plans.warehouse import Warehouse
from cadastra.schemas import HISTORY_SCHEMA

DIALECT = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# About as many leads as a spreadsheet program can open.
LEADS_PER_FILE = 1_000_000
COLUMNS = HISTORY_SCHEMA.fieldNames()


def _line(values: list[Column]) -> Column:
    """A line of the file; Spark's own CSV writer would quote NULLs too once it quotes all texts."""
    return F.concat_ws(";", *(F.coalesce(F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for v in values))


def export_month(wh: Warehouse, month: str) -> str:
    """Write the stored leads of ``month`` and make them its export at once; return the folder.

    No file mixes two states; leads without one have files of their own, and
    large states have several.  A failed export leaves the earlier one.
    """
    # Distinct folder names also for NULL and an empty text.
    state = F.coalesce(F.concat(F.lit("uf-"), "uf"), F.lit("sem-uf")).alias("estado")
    rows = wh.read("leads").where(F.col("data_referencia") == month).select(state, *COLUMNS)
    files = rows.groupBy("estado").agg(F.ceil(F.count("*") / LEADS_PER_FILE).cast("int").alias("partes"))
    part = F.pmod(F.xxhash64("cnpj"), F.col("partes")).cast("int").alias("parte")
    lines = rows.join(F.broadcast(files), "estado").select("estado", part, "cnpj", _line([F.col(c) for c in COLUMNS]).alias("value"))
    header = _line([F.lit(c) for c in COLUMNS])
    headers = files.select("estado", F.explode(F.sequence(F.lit(0), F.col("partes") - 1)).alias("parte"), F.lit(None).cast("string").alias("cnpj"), header.alias("value"))
    # One task writes a file, its header first, as NULL sorts before every id.
    whole = headers.unionByName(lines).repartition("estado", "parte").sortWithinPartitions("estado", "parte", "cnpj").drop("cnpj")
    return wh.publish(f"exports/{month}", lambda folder: whole.write.partitionBy("estado", "parte").text(folder))


def read_export(wh: Warehouse, month: str) -> DataFrame:
    """The leads in the files of a month's export, and ``arquivo``, the file's path below the export folder."""
    folder = wh.published(f"exports/{month}")
    # Fields without quotes are read as this text, which no lead can hold.
    nothing = uuid.uuid4().hex
    files = wh.spark.read.schema(HISTORY_SCHEMA).options(**DIALECT, multiLine="true", nullValue=nothing, emptyValue="", maxCharsPerColumn="-1")
    below = F.url_decode(F.regexp_replace(F.element_at(F.split("_metadata.file_path", f"/{folder.rsplit('/', 1)[1]}/"), -1), r"\+", "%2B"))
    return files.csv(folder).select(*COLUMNS, below.alias("arquivo"))
