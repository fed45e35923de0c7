"""Warehouse tables on shared storage, as Parquet folders.

* Replaced tables (staging, ``leads_current``) are written beside the live
  version and switched by rewriting a small pointer file, so readers see
  either the old or the new table, never an empty or half-written one.
  Of the versions that a process made, it keeps the live one and the one
  before, which readers may still hold, and removes older ones; those of
  other processes are left alone (rename is not atomic on object stores, so
  there the switch is only as safe as the store's single-object write).
* Insert-only tables (lookups, history) only ever receive appends of rows
  whose keys are absent; the history is partitioned by month so a month's
  check reads only that month.  A whole month can also be replaced: its new
  rows are written to a folder of their own, and one small pointer file makes
  readers take them instead.  Readers that have started keep the old files.
  ``merge_files`` replaces small files by larger ones in the same way.
* Finished months are recorded, so an interrupted load resumes where it
  stopped.

One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.operators.common import together
from cadastra.schemas import (
    DIM_CNAE_SCHEMA,
    DIM_MUNICIPIO_SCHEMA,
    HISTORY_SCHEMA,
    LEAD_SCHEMA,
    STAGED_COMPANY_SCHEMA,
    STAGED_ESTABLISHMENT_SCHEMA,
)

REPLACED = {
    "estabelecimentos_raw": STAGED_ESTABLISHMENT_SCHEMA,
    "empresas_raw": STAGED_COMPANY_SCHEMA,
    "leads_current": LEAD_SCHEMA,
}
APPENDED = {
    "dim_cnae": DIM_CNAE_SCHEMA,
    "dim_municipio": DIM_MUNICIPIO_SCHEMA,
    "leads": HISTORY_SCHEMA,
}
POINTER = "_CURRENT"
# Months of the history that were replaced: a folder for each version, and the version that counts.
REPLACED_MONTHS = "leads_replaced"
# Lookups whose files were merged: their current version.
MERGED = "_merged"
# Let a search for one cnpj skip files whose range of ids holds it but whose rows do not.
ID_FILTER = {"parquet.bloom.filter.enabled#cnpj": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
# Size of a merged data file.
FILE_BYTES = 128 << 20


class Warehouse:
    """The six warehouse tables under one root folder (local path or URI)."""

    def __init__(self, spark: SparkSession, root: str):
        from cadastra.sources.archives import _filesystem

        self.spark = spark
        self.root = root.rstrip("/")
        self._fs, self._fs_root = _filesystem(self.root)
        self._made_here: dict[str, list[tuple[str, ...]]] = {}

    # ----------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, *parts: str) -> str:
        return "/".join([self._fs_root.rstrip("/"), *parts])

    def _read_text(self, *parts: str) -> str | None:
        from pyarrow import fs

        p = self._fs_path(*parts)
        if self._fs.get_file_info(p).type != fs.FileType.File:
            return None
        with self._fs.open_input_stream(p) as f:
            return f.read().decode("utf-8").strip()

    def _write_text_atomically(self, text: str, *parts: str) -> None:
        final = self._fs_path(*parts)
        temp = f"{final}.{uuid.uuid4().hex}.tmp"
        self._fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
        with self._fs.open_output_stream(temp) as f:
            f.write(text.encode("utf-8"))
        self._fs.move(temp, final)

    # ----------------------------------------------------------------- setup
    def setup(self) -> None:
        """Create every table that does not exist yet; safe to repeat."""
        for table, schema in REPLACED.items():
            if self._read_text(table, POINTER) is None:
                self.replace(table, self.spark.createDataFrame([], schema))
        for table, schema in APPENDED.items():
            empty = self.spark.createDataFrame([], schema)
            writer = empty.write.mode("ignore")
            if table == "leads":
                writer = writer.partitionBy("data_referencia")
            writer.parquet(self.path(table))

    # ------------------------------------------------------------------ read
    def read(self, table: str) -> DataFrame:
        """A fresh DataFrame over the table's current content."""
        if table in REPLACED:
            version = self._read_text(table, POINTER)
            if version is None:
                raise FileNotFoundError(f"table {table} does not exist; run setup first")
            return self.spark.read.schema(REPLACED[table]).parquet(f"{self.path(table)}/{version}")
        rows = self.spark.read.schema(APPENDED[table]).parquet(self._appended_folder(table))
        if table == "leads" and (replaced := self.replaced_months()):
            instead = self.spark.read.schema(APPENDED[table]).parquet(*(f"{self.path(REPLACED_MONTHS)}/{v}" for v in replaced.values()))
            return rows.where(~F.col("data_referencia").isin(list(replaced))).unionByName(instead)
        return rows

    def _appended_folder(self, table: str) -> str:
        merged = self._read_text(f"{table}{MERGED}", POINTER)
        return f"{self.path(table)}{MERGED}/{merged}" if merged else self.path(table)

    def replaced_months(self) -> dict[str, str]:
        """Months of the history that were replaced, with the folder of their current version."""
        from pyarrow import fs

        found = self._fs.get_file_info(fs.FileSelector(self._fs_path(REPLACED_MONTHS), allow_not_found=True))
        months = [i.base_name.removesuffix(".month") for i in found if i.base_name.endswith(".month")]
        return {m: self._read_text(REPLACED_MONTHS, f"{m}.month") for m in sorted(months)}

    # ----------------------------------------------------------------- write
    def write_version(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; return it with its row count.

        The count is observed during the write, so no extra pass is needed.
        """
        from pyspark.sql import Observation

        schema: T.StructType = REPLACED[table]
        if table == "leads_current":
            df = df.sortWithinPartitions("cnpj")
        version = f"v-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        seen = Observation(f"{table}-{version}")
        rows = df.select(*schema.fieldNames()).observe(seen, F.count(F.lit(1)).alias("n"))
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/{version}")
        return version, int(seen.get.get("n", 0))

    def discard_version(self, table: str, version: str) -> None:
        """Remove a version this process wrote and never made visible."""
        self._fs.delete_dir(self._fs_path(table, version))

    def switch(self, table: str, version: str, keep: int = 1) -> None:
        """Make ``version`` the live table (one small atomic pointer write); ``keep`` older ones of this process stay."""
        self._write_text_atomically(version, table, POINTER)
        self._supersede(table, (table, version), keep)

    def _supersede(self, name: str, folder: tuple[str, ...], keep: int = 1) -> None:
        made = self._made_here.setdefault(name, [])
        made.append(folder)
        while len(made) > keep + 1:
            self._fs.delete_dir(self._fs_path(*made.pop(0)))

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as a new version beside the live one, then switch the pointer."""
        version, _ = self.write_version(table, df)
        self.switch(table, version)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows (callers pass only rows whose keys are absent).

        History rows are range-partitioned and sorted by (month, cnpj), so
        each file covers a narrow cnpj range and a point lookup reads few
        row groups (Parquet min/max statistics) inside its month folder.
        """
        schema: T.StructType = APPENDED[table]
        rows = df.select(*schema.fieldNames())
        if table == "leads":
            if replaced := self.replaced_months():
                month = F.col("data_referencia")
                for (known,) in rows.where(month.isin(list(replaced))).select(month).distinct().collect():
                    added = rows.where(month == known).repartitionByRange("cnpj").sortWithinPartitions("cnpj")
                    added.write.options(**ID_FILTER).mode("append").parquet(f"{self.path(REPLACED_MONTHS)}/{replaced[known]}")
                rows = rows.where(~month.isin(list(replaced)))
            rows = rows.repartitionByRange("data_referencia", "cnpj").sortWithinPartitions("data_referencia", "cnpj")
            rows.write.options(**ID_FILTER).mode("append").partitionBy("data_referencia").parquet(self.path(table))
        else:
            rows.write.mode("append").parquet(self._appended_folder(table))

    def replace_month(self, month: str, df: DataFrame, files: int | None = None) -> None:
        """Make ``df`` (lead columns) all there is of ``month`` in the history; readers see the old or the new month.

        Spark chooses the number of ``files`` if it is not given.
        """
        version = f"{month}-{uuid.uuid4().hex}"
        rows = df.withColumn("data_referencia", F.lit(month)).select(*APPENDED["leads"].fieldNames())
        ranges = rows.repartitionByRange(*([files] if files else []), "cnpj")
        ranges.sortWithinPartitions("cnpj").write.options(**ID_FILTER).parquet(f"{self.path(REPLACED_MONTHS)}/{version}")
        self._write_text_atomically(version, REPLACED_MONTHS, f"{month}.month")
        self._supersede(f"{REPLACED_MONTHS}/{month}", (REPLACED_MONTHS, version))

    # ----------------------------------------------------------- maintenance
    def _data_files(self, folder: str) -> list[int]:
        """Sizes of the data files right in a folder."""
        from pyarrow import fs

        found = self._fs.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [i.size for i in found if i.base_name.endswith(".parquet") and not i.base_name.startswith(("_", "."))]

    def merge_files(self, file_bytes: int = FILE_BYTES) -> None:
        """Write lookups, and months of the history, that lie in more files than their size calls for anew.

        Each load appends files of its own, however few rows it adds.  The
        rows stay the same, and readers see the old or the new files.  A merge
        that is stopped changes nothing.
        """
        def wanted(sizes: list[int]) -> int | None:
            fewer = max(1, -(-sum(sizes) // file_bytes))
            return fewer if fewer < len(sizes) else None

        merges = []
        for table in ("dim_cnae", "dim_municipio"):
            below = self._appended_folder(table).removeprefix(self.root).strip("/")
            if files := wanted(self._data_files(self._fs_path(below))):
                rows = self.read(table).repartition(files)
                merges.append(partial(self.publish, f"{table}{MERGED}", rows.write.parquet, keep=1))
        replaced = self.replaced_months()
        for month in sorted({*replaced, *self._partitions("leads")}):
            folder = (REPLACED_MONTHS, replaced[month]) if month in replaced else ("leads", f"data_referencia={month}")
            if files := wanted(self._data_files(self._fs_path(*folder))):
                merges.append(partial(self.replace_month, month, self.read("leads").where(F.col("data_referencia") == month), files))
        # A merge has as few tasks as files, so several run side by side.
        together(*merges)

    def _partitions(self, table: str) -> list[str]:
        from pyarrow import fs

        found = self._fs.get_file_info(fs.FileSelector(self._fs_path(table), allow_not_found=True))
        return [i.base_name.partition("=")[2] for i in found if "=" in i.base_name]

    def contents(self) -> DataFrame:
        """``tabela, data_referencia, linhas, arquivos``: rows and the files that hold them, by month for the history."""
        counts = F.count("*").alias("linhas"), F.count_distinct("_file").alias("arquivos")
        parts = []
        for table in (*REPLACED, *APPENDED):
            month = F.col("data_referencia") if table == "leads" else F.lit(None).cast("string")
            rows = self.read(table).select(month.alias("data_referencia"), F.input_file_name().alias("_file"))
            found = rows.groupBy("data_referencia").agg(*counts) if table == "leads" else rows.agg(*counts).withColumn("data_referencia", F.lit(None).cast("string"))
            parts.append(found.select(F.lit(table).alias("tabela"), "data_referencia", "linhas", "arquivos"))
        return reduce(DataFrame.unionByName, parts)

    # ------------------------------------------------------------- published
    def publish(self, name: str, write: Callable[[str], None], keep: int = 0) -> str:
        """Have ``write`` fill a new folder and make it what ``name`` stands for, at once; return the folder.

        Of what this process published before under the name, the last ``keep`` folders stay.
        """
        version = f"v-{uuid.uuid4().hex}"
        write(f"{self.path(name)}/{version}")
        self.switch(name, version, keep)
        return f"{self.path(name)}/{version}"

    def published(self, name: str) -> str:
        """The folder that ``name`` stands for."""
        version = self._read_text(name, POINTER)
        if version is None:
            raise FileNotFoundError(f"nothing is published as {name}")
        return f"{self.path(name)}/{version}"

    # -------------------------------------------------------------- progress
    def finished_months(self, run: str = "backfill") -> set[str]:
        """Months recorded as fully loaded by ``run``."""
        from pyarrow import fs

        sel = fs.FileSelector(self._fs_path("_progress", run), allow_not_found=True)
        return {i.base_name.removesuffix(".done") for i in self._fs.get_file_info(sel) if i.base_name.endswith(".done")}

    def mark_finished(self, month: str, run: str = "backfill") -> None:
        self._write_text_atomically(_dt.datetime.now(_dt.timezone.utc).isoformat(), "_progress", run, f"{month}.done")
