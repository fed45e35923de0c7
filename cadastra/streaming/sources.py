"""File stream sources over registry tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_path(folder: str, name: str) -> str:
    """Path a file stream source can watch for table ``name``.

    A table stored as a folder of parts is watched as that folder; a table
    stored as one file is watched through a glob naming it, since a file
    stream source lists folders and globs, not single files.
    """
    from cadastra.sources.archives import _filesystem
    from pyarrow import fs

    path = os.path.join(folder, f"{name}.parquet")
    filesystem, local = _filesystem(path)
    if filesystem.get_file_info(local).type == fs.FileType.Directory:
        return path
    return f"{path}*"


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over table ``name`` in ``folder``, with the schema of its current files."""
    schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(folder, name))
