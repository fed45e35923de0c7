"""Run a Python function over the rows of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Rows that a batch of results holds at most.
ROWS = 256


def map_rows(df: DataFrame, start: Callable[[], Callable[..., tuple]], schema: pa.Schema) -> DataFrame:
    """Apply a function to every row of ``df``, with a column per argument; it returns a row of ``schema``.

    ``start`` runs once in each task and returns the function, so that models
    are set up once.  Rows stay in their partition, and only ``ROWS`` results
    are held at a time, however long the texts are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = [function(*(value.as_py() for value in row)) for row in zip(*part.columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))
