"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components, and a part is compared with the entries whose sums
are next to its own first, then with those further and further away.  Two
parts of ``n`` components whose sums are ``g`` apart have a squared distance of
at least ``g * g / n``, so the search in a direction ends once this strictly
exceeds the best distance found.  At an equal distance it goes on, since an
entry there may have the lower number.

All counting is in whole numbers, so results do not depend on how rows are
dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.nearest import quantised
from cadastra.operators.common import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Vectors that a task works on at once.
TOGETHER = 4_096


class Codebook:
    """The entries for one part of all vectors, sorted by component sum."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.sums = sums[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the nearest entry, the lowest number among equals, and the squared distance to it."""
        size, width = self.entries.shape
        own = parts.sum(axis=1)
        best = np.full(len(parts), np.iinfo(np.int64).max // max(1, width))
        found = np.full(len(parts), size)
        above = np.searchsorted(self.sums, own)
        going = [(1, np.arange(len(parts)), above), (-1, np.arange(len(parts)), above - 1)]
        while going:
            step, rows, at = going.pop(0)
            inside = (at >= 0) & (at < size)
            rows, at = rows[inside], at[inside]
            near = np.square(self.sums[at] - own[rows]) <= best[rows] * width
            rows, at = rows[near], at[near]
            if not len(rows):
                continue
            entry = self.order[at]
            distance = np.square(parts[rows] - self.entries[entry]).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            going.append((step, rows, at + step))
        return found, best


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows, parts and components; components that a vector lacks are 0."""
    rows = np.zeros((len(vectors), PARTS * width), np.int64)
    rows[np.arange(PARTS * width) < np.asarray(pc.list_value_length(vectors))[:, None]] = vectors.flatten()
    # A squared distance times the width must fit into 64 bits.
    if rows.size and int(np.abs(rows).max()) * 2 * width >= 1 << 31:
        raise ValueError("a component is too large for exact distances")
    return rows.reshape(len(rows), PARTS, width)


def _assigned(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with their parts, the entry of each part, and the distances."""
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            some = batch.slice(at, TOGETHER)
            parts = _parts(some.column("vector"), books[0].entries.shape[1])
            entries, distances = zip(*(book.nearest(parts[:, p]) for p, book in enumerate(books)), strict=True)
            yield some, parts, np.stack(entries, axis=1), np.stack(distances, axis=1)


def train_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks for the parts of ``vectors`` (``vec_id, vector`` of whole numbers): parts, entries, components.

    They start as the vectors with the smallest ids.  In each round every part
    goes to its nearest entry, and each entry becomes the rounded-down mean of
    its parts; entries without parts stay.  With fewer vectors than entries
    there are fewer entries, and without vectors the result is None.  NULL
    vectors take no part; shorter ones are filled up with 0.

    Only sums by entry leave the tasks, so what reaches the driver is as large
    as the codebooks, however many vectors there are.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    first = pa.array([r.vector for r in vectors.orderBy("vec_id", "vector").limit(ENTRIES).collect()], pa.list_(pa.int64()))
    if not len(first):
        return None
    width = -(-vectors.agg(F.max(F.size("vector"))).first()[0] // PARTS)
    books = _parts(first, width).transpose(1, 0, 2).copy()
    size = books.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last component of an entry counts its parts.
        total = np.zeros((PARTS, size, width + 1), np.int64)
        for _, parts, entries, _ in _assigned(batches, [Codebook(b) for b in shared.value]):
            for p in range(PARTS):
                np.add.at(total[p], (entries[:, p], slice(0, width)), parts[:, p])
                total[p, :, width] += np.bincount(entries[:, p], minlength=size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])

    for _ in range(ROUNDS):
        shared = vectors.sparkSession.sparkContext.broadcast(books)
        total = np.zeros((PARTS, size, width + 1), np.int64)
        for cell, value in vectors.mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            total.ravel()[cell] = value
        counts = total[:, :, width:]
        books = np.where(counts > 0, total[:, :, :width] // np.maximum(counts, 1), books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id, code, error`` and the columns ``keep`` of every vector that is not NULL.

    ``code`` has two hexadecimal digits for each part, the number of its
    nearest entry; ``error`` is the squared distance over all parts.  Repeated
    rows are encoded each, and columns that are not named are left out.
    """
    kept = vectors.where("vector is not null").select("vec_id", "vector", F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, entries, distances in _assigned(batches, [Codebook(b) for b in shared.value]):
            codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), pa.array(codes), pa.array(distances.sum(axis=1)), rows.column("kept")],
                names=["vec_id", "code", "error", "kept"])

    coded = kept.mapInArrow(encode, f"vec_id long, code string, error long, kept {kept.schema['kept'].dataType.simpleString()}")
    return coded.select("vec_id", "code", "error", *(F.col("kept")[c].alias(c) for c in keep))


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    given = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = given.select("vec_id", "label", quantised(F.col("embedding"), SCALE).alias("vector"))
    codebooks = train_codebooks(vectors)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(encode_vectors(vectors, codebooks, keep=("label",)))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
