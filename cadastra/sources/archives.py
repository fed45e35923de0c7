"""Expansion of landed ZIP archives on the executors.

An archive's directory is read first, and its members are dealt to tasks by
size: usually one task an archive, several for one with large members.  Members
are streamed (never read whole) into ``<target>/<month>/<member>`` on shared storage.  A member is written
under a temporary name and renamed into place, so a retried task overwrites
cleanly and readers never see half a member.  Member paths that are absolute
or contain a ``..`` segment are refused and never written.  A file that is
not a ZIP archive (an empty file, an HTML error page) is reported as
``bad_zip``; any other failure as ``error``.  Archives are never removed.
"""

from __future__ import annotations

import heapq
import io
import re
import shutil
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.operators.common import bounded_broadcast, materialize
from cadastra.schemas import EXPANSION_SCHEMA

COPY_CHUNK = 1 << 20

# Unpacked bytes for one task, unless a single member has more.
TASK_BYTES = 1 << 28
# An archive's directory is at its end; one longer than this leaves the archive to a single task.
DIRECTORY_BYTES = 1 << 20

# Bytes in the smallest possible ZIP archive (an empty end-of-directory record).
MIN_ZIP_BYTES = 22


def _ship_with_tasks() -> None:
    """Send this module's code with the tasks, so executors need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(target: str):
    """A pyarrow filesystem and root path for a local folder or a URI (hdfs://, s3a://, ...)."""
    from pyarrow import fs

    if "://" in target:
        # Spark calls the same store s3a.
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", target))
    import os

    return fs.LocalFileSystem(), os.path.abspath(target)


def is_unsafe_member(name: str) -> bool:
    """True for member paths that would land outside the target folder."""
    if not name or name.startswith(("/", "\\")) or (len(name) > 1 and name[1] == ":"):
        return True
    return any(part == ".." for part in name.replace("\\", "/").split("/"))


def expand_one(arquivo: str, month: str, source, target: str, suffix: str = "", members: set[int] | None = None) -> list[tuple]:
    """Expand one archive (bytes or a seekable file); return the outcome rows.

    Only members ending in ``suffix`` and, if given, with these places in the directory are expanded.
    """
    try:
        handle = io.BytesIO(source) if isinstance(source, (bytes, bytearray, memoryview)) else source
        archive = zipfile.ZipFile(handle)
    except zipfile.BadZipFile:
        return [(arquivo, month, None, None, "bad_zip")]
    except Exception:
        return [(arquivo, month, None, None, "error")]
    rows: list[tuple] = []
    filesystem, root = _filesystem(target)
    # Archives of a month may name their members alike, so each has a folder of its own.
    folder = f"{root.rstrip('/')}/{month}/{arquivo}"
    with archive:
        for place, info in enumerate(archive.infolist()):
            member = info.filename
            if not member.upper().endswith(suffix) or (members is not None and place not in members):
                continue
            if is_unsafe_member(member):
                rows.append((arquivo, month, member, int(info.file_size), "refused"))
                continue
            final = f"{folder}/{member}"
            try:
                if info.is_dir():
                    filesystem.create_dir(final.rstrip("/"), recursive=True)
                else:
                    parent = final.rsplit("/", 1)[0]
                    filesystem.create_dir(parent, recursive=True)
                    temp = f"{parent}/.{member.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.tmp"
                    try:
                        with archive.open(info) as src, filesystem.open_output_stream(temp) as out:
                            shutil.copyfileobj(src, out, COPY_CHUNK)
                        filesystem.move(temp, final)
                    except BaseException:
                        try:
                            filesystem.delete_file(temp)
                        except Exception:
                            pass
                        raise
                rows.append((arquivo, month, member, int(info.file_size), "ok"))
            except Exception:
                rows.append((arquivo, month, member, int(info.file_size), "error"))
    return rows


def _outcome_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in EXPANSION_SCHEMA.fields])
    frame["bytes"] = frame["bytes"].astype("Int64")
    return frame


def members_by_task(tail: bytes, suffix: str = "") -> list[list[int]] | None:
    """Places of an archive's members in groups of about equal size, one for each task; None if the directory cannot be read."""
    try:
        with zipfile.ZipFile(io.BytesIO(tail)) as archive:
            sizes = [(info.file_size, place) for place, info in enumerate(archive.infolist()) if info.filename.upper().endswith(suffix)]
    except Exception:
        return None
    groups = [(0, number, []) for number in range(max(1, min(len(sizes), -(-sum(size for size, _ in sizes) // TASK_BYTES))))]
    for size, place in sorted(sizes, reverse=True):
        held, number, places = heapq.heappop(groups)
        heapq.heappush(groups, (held + size, number, [*places, place]))
    return [places for _, _, places in groups]


def deal_members(archives: DataFrame, suffix: str = "") -> DataFrame:
    """``archives`` (``_nome, _mes, _conteudo``) with a row and a task for each group of members, ``_membros``."""
    rows = archives.withColumn("_id", F.xxhash64("_nome", "_mes", "_conteudo"))

    def directories(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, group) for i, tail in zip(batch["_id"], batch["_fim"]) for group in members_by_task(tail or b"", suffix) or [None]]
            yield pd.DataFrame(found, columns=["_id", "_membros"])

    tails = rows.select("_id", F.substring("_conteudo", -DIRECTORY_BYTES, DIRECTORY_BYTES).alias("_fim"))
    groups = materialize(tails.mapInPandas(directories, "_id bigint, _membros array<int>").distinct())
    # A row for each group, without any content, is little enough to be numbered in one place.
    numbered = groups.withColumn("_tarefa", F.row_number().over(Window.orderBy("_id", "_membros")))
    return rows.join(bounded_broadcast(numbered), "_id").repartitionById(max(1, groups.count()), "_tarefa")


def expand_archive_rows(
    archives: DataFrame, target: str, name: str = "nome", month: str = "data_referencia", content: str = "conteudo", suffix: str = ""
) -> DataFrame:
    """Lazy outcome rows for archives held inline as binary (``nome, data_referencia, conteudo``).

    The result re-runs the expansion each time it is evaluated; materialise it
    once (see ``cadastra.plans.ingest``).
    """
    _ship_with_tasks()
    rows = deal_members(archives.select(F.col(name).alias("_nome"), F.col(month).alias("_mes"), F.col(content).alias("_conteudo")), suffix)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for arquivo, mes, data, members in zip(batch["_nome"], batch["_mes"], batch["_conteudo"], batch["_membros"]):
                out.extend(expand_one(arquivo, mes, data if data is not None else b"", target, suffix, None if members is None else set(members)))
            yield _outcome_frame(out)

    return rows.mapInPandas(expand, EXPANSION_SCHEMA)


def expand_archive_files(
    files: DataFrame, target: str, partitions: int | None = None, path: str = "path", name: str = "nome", month: str = "data_referencia"
) -> DataFrame:
    """Lazy outcome rows for archives stored as files: only paths travel, each task opens its archive."""
    _ship_with_tasks()
    rows = files.select(F.col(path).alias("_path"), F.col(name).alias("_nome"), F.col(month).alias("_mes"))
    if partitions:
        rows = rows.repartition(partitions, "_path")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple] = []
            for p, arquivo, mes in zip(batch["_path"], batch["_nome"], batch["_mes"]):
                filesystem, root = _filesystem(p)
                try:
                    if filesystem.get_file_info(root).size < MIN_ZIP_BYTES:
                        out.append((arquivo, mes, None, None, "bad_zip"))
                        continue
                    with filesystem.open_input_file(root) as handle:
                        out.extend(expand_one(arquivo, mes, handle, target))
                except Exception:
                    out.append((arquivo, mes, None, None, "error"))
            yield _outcome_frame(out)

    return rows.mapInPandas(expand, EXPANSION_SCHEMA)


def refused_lines(archives: DataFrame) -> DataFrame:
    """Lines, and lines that are not valid UTF-8, of the refused members of inline archives."""
    _ship_with_tasks()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for arquivo, data in zip(batch["nome"], batch["conteudo"]):
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    for info in archive.infolist():
                        if not is_unsafe_member(info.filename) or info.is_dir():
                            continue
                        lines = invalid = 0
                        with archive.open(info) as member:
                            for line in member:
                                lines += 1
                                try:
                                    line.decode("utf-8")
                                except UnicodeDecodeError:
                                    invalid += 1
                        rows.append((arquivo, info.filename, lines, invalid))
            yield pd.DataFrame(rows, columns=["arquivo", "membro", "linhas", "linhas_invalidas"])

    return archives.select("nome", "conteudo").mapInPandas(count, "arquivo string, membro string, linhas bigint, linhas_invalidas bigint")


def bad_archives(outcomes: DataFrame) -> DataFrame:
    """Archives of which all or some members could not be expanded: ``arquivo, data_referencia, status``, one row each."""
    failed = outcomes.where(F.col("status").isin("bad_zip", "error"))
    return failed.groupBy("arquivo", "data_referencia").agg(F.min("status").alias("status"))


def member_paths(outcomes: DataFrame, target: str) -> DataFrame:
    """Written members with their path below ``target``, which identifies read rows."""
    return outcomes.where(F.col("status") == "ok").select(
        "arquivo", "data_referencia", "membro", F.concat_ws("/", "data_referencia", "arquivo", "membro").alias("_relativo")
    )


def path_below(target: str, path: Column | None = None) -> Column:
    """``path`` below ``target``; by default that of the file a row was read from, without URL escapes."""
    if path is None:
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = target.partition("://")[2] or target
    below = "/" + root.strip("/").rsplit("/", 1)[-1] + "/"
    return F.substr(path, F.instr(path, below) + len(below))


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that Spark's readers would take for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def expansion_summary(outcomes: DataFrame) -> DataFrame:
    """Per month: archives expanded, members written, members refused and archives that failed."""
    archive_failed = F.col("membro").isNull()
    return outcomes.groupBy("data_referencia").agg(
        F.countDistinct(F.when(~archive_failed, F.col("arquivo"))).alias("arquivos_expandidos"),
        F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).cast("bigint").alias("membros_gravados"),
        F.sum(F.when(F.col("status") == "refused", 1).otherwise(0)).cast("bigint").alias("membros_recusados"),
        F.sum(F.when(F.col("status") == "error", 1).otherwise(0)).cast("bigint").alias("falhas"),
        F.countDistinct(F.when(archive_failed, F.col("arquivo"))).alias("arquivos_com_falha"),
    )
