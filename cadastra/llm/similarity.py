"""Exact Jaccard join of documents on word shingles.

The documents are rows of a sparse matrix with a column for each shingle, and
the join asks which products of two rows are large enough.  The product is
taken in blocks, and bounds that follow from the rows' sizes discard pairs
before their overlap is counted:

1. Columns are dealt into a few more parts than two linked rows can have
   differences, so linked rows agree in some part.  Rows that agree in a part
   form a block (:func:`block_keys`).
2. Each row is folded to a string of parities.  Two rows differ in at least
   as many shingles as their parities do, which rules out most of a block.
3. What is left is counted exactly.

Documents with equal sets are one row.  In a block everything is first
compared with one member; only members that stay apart are compared with each
other, so large groups of near copies do not grow into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.operators.components import connected_components
from cadastra.llm.words import mix, shingle_sets, text_batches, word_hashes
from cadastra.operators.common import bounded_broadcast, materialize

WORDS = 5
# Least share of common shingles among all of both documents, in percent.
SIMILAR = 80
# Rows of a block that one task compares with as many others.
BLOCK_ROWS = 4_096
# Bytes of block rows, and of shingles, that a task holds at once.
CALL_BYTES, HELD_BYTES = 1 << 24, 1 << 22
# 64-bit words of parities compared at once.
COMPARED = 1 << 20


def differences_allowed(size: int, other: int, similar: int = SIMILAR) -> int:
    """Shingles that only one of two linked sets of these sizes may hold."""
    return (size + other) * (100 - similar) // (100 + similar)


def size_classes(similar: int = SIMILAR, limit: int = 1 << 31) -> np.ndarray:
    """Smallest size of each class; sets that can link are in the same class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < limit:
        starts.append(100 * starts[-1] // similar + 1)
    return np.array(starts)


def block_keys(shingles: np.ndarray, classes: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """Keys such that any two linked sets share at least one.

    For each class of the larger partner, shingles are dealt into ``parts``
    by hash.  Linked sets with ``d`` differences agree in at least
    ``parts - d`` parts.  The fullest of these is then among the ``d + 1``
    fullest parts of both sets, whichever the order among equals, as long as
    it depends on a part's content alone.
    """
    size, keys = len(shingles), []
    own = int(np.searchsorted(classes, size, side="right")) - 1
    for level in (own, own + 1):
        largest = int(classes[level + 1]) - 1
        partner = min(largest, 100 * size // similar)
        if partner < classes[level]:
            break
        most = differences_allowed(largest, largest, similar)
        parts = most + 1 + max(4, most // 5)
        chosen = differences_allowed(size, partner, similar) + 1
        part = ((mix(shingles ^ np.uint64(level + 1)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.intp)
        content = np.zeros(parts, np.uint64)
        np.add.at(content, part, shingles)
        content = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64(level << 32)))
        fullness = (np.bincount(part, minlength=parts).astype(np.uint64) << np.uint64(40)) | (content >> np.uint64(24))
        keys.append(content[np.argpartition(fullness, parts - chosen)[parts - chosen:]])
    return np.concatenate(keys)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of about four times as many slots as there are shingles: is the number of shingles in it odd?"""
    bits = 1 << max(6, (4 * len(shingles) - 1).bit_length())
    slots = (mix(shingles ^ np.uint64(0x5BD1E995)) & np.uint64(bits - 1)).astype(np.intp)
    return np.packbits(np.bincount(slots, minlength=bits) & 1, bitorder="little").view(np.uint64)


def fold(row: np.ndarray, length: int) -> np.ndarray:
    """Parities for fewer slots."""
    while len(row) > length:
        row = row[: len(row) // 2] ^ row[len(row) // 2 :]
    return row


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in text_batches(batches):
        hashes, bounds = word_hashes(batch.column("text"))
        yield from zip(batch.column("doc_id").to_pylist(), shingle_sets(hashes, bounds, WORDS), strict=True)


def _chunks(rows: Iterator[tuple]) -> Iterator[list]:
    """Lists of rows, whose last value is an array, of about ``HELD_BYTES``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += row[-1].nbytes + 100
        if size >= HELD_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _set_id(shingles: np.ndarray) -> np.ndarray:
    return mix(mix(shingles ^ np.uint64(0x27D4EB2F)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(_sets(batches)):
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([i for i, _ in rows], pa.int64()),
            "n_shingles": pa.array([len(s) for _, s in rows], pa.int64()),
            "set_id": pa.array([int(_set_id(s).view(np.int64)[0]) if len(s) else None for _, s in rows], pa.int64()),
            "parities": pa.array([parities(s).tobytes() if len(s) else None for _, s in rows], pa.binary()),
        })


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes, seen = size_classes(), set()

    def new() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, shingles in _sets(batches):
            if len(shingles) and (set_id := int(_set_id(shingles).view(np.int64)[0])) not in seen:
                seen.add(set_id)  # copies add nothing, and a task may hold very many
                keys = block_keys(shingles, classes)
                yield keys.view(np.int64), np.full(len(keys), set_id)

    for rows in _chunks(new()):
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], names=["key", "set_id"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(_sets(batches)):
        yield pa.RecordBatch.from_pydict({
            "id": pa.array([i for i, _ in rows], pa.int64()),
            "shingles": pa.array([s.view(np.int64) for _, s in rows], pa.list_(pa.int64())),
        })


def _pass_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose parities allow a link."""
    for batch in batches:
        keep = []
        for size, row, other, against in zip(*(batch.column(c).to_pylist() for c in ("a_size", "a_row", "b_size", "b_row")), strict=True):
            x, y = np.frombuffer(row, np.uint64), np.frombuffer(against, np.uint64)
            length = min(len(x), len(y))
            keep.append(np.bitwise_count(fold(x, length) ^ fold(y, length)).sum() <= differences_allowed(size, other))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _block_products(table: pa.Table) -> pa.Table:
    """Pairs of different components whose parities allow a link, in each block of the table."""
    table = table.sort_by([("key", "ascending"), ("row_block", "ascending"), ("column_block", "ascending"), ("id", "ascending")])
    key, first, second, ids, sizes, components, own = (
        table.column(c).to_numpy() for c in ("key", "row_block", "column_block", "id", "size", "component", "block"))
    rows = table.column("row").to_pylist()
    cells = np.flatnonzero(np.concatenate(([True], (np.diff(key) != 0) | (np.diff(first) != 0) | (np.diff(second) != 0))))
    found = [np.empty((0, 2), np.int64)]
    for start, stop in zip(cells, [*cells[1:], len(key)], strict=True):
        length = min(len(r) for r in rows[start:stop]) // 8
        matrix = np.stack([fold(np.frombuffer(r, np.uint64), length) for r in rows[start:stop]])
        at = np.arange(start, stop)
        left, right = at[own[at] == first[start]], at[own[at] == second[start]]
        step = max(1, COMPARED // (length * len(right)))
        for i in range(0, len(left), step):
            some = left[i : i + step]
            apart = np.bitwise_count(matrix[some - start][:, None] ^ matrix[right - start][None]).sum(axis=2, dtype=np.int64)
            may = apart <= (sizes[some][:, None] + sizes[right][None]) * (100 - SIMILAR) // (100 + SIMILAR)
            may &= components[some][:, None] != components[right][None]
            x, y = np.nonzero(may)
            found.append(np.stack([ids[some[x]], ids[right[y]]], axis=1))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of document ids whose texts really link."""
    pairs = materialize(pairs)
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = documents.join(bounded_broadcast(wanted), "doc_id", "left_semi")
    sets = materialize(texts.mapInArrow(_shingles, "id long, shingles array<long>"))
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return materialize(both.where((100 + SIMILAR) * common >= SIMILAR * (F.size("a_set") + F.size("b_set"))).select("a", "b"))


def shingle_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents link when they share at least 80 % of the distinct
    five-word shingles of both; a component is named by its smallest
    ``doc_id``.  Texts of fewer words are one shingle; NULL, empty and
    wordless texts have none and stay alone.  ``doc_id`` must be distinct and
    not NULL; columns other than ``doc_id, text`` are ignored.
    """
    documents = documents.select("doc_id", "text")
    described = materialize(documents.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, parities binary"))
    # One document stands for all with the same set.
    sets = materialize(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("parities").alias("row")))

    keys = documents.mapInArrow(_keys, "key long, set_id long")
    block = Window.partitionBy("key")
    ranked = keys.select("key", "set_id", F.min("set_id").over(block).alias("hub"), F.max("set_id").over(block).alias("last"))
    members = materialize(ranked.where("hub <> last").select("key", "set_id", "hub").distinct())

    rows = sets.select("set_id", "id", "size", "row")
    stars = materialize(members.where("set_id <> hub").select("set_id", "hub").distinct())
    compared = (
        stars.join(rows.toDF("set_id", "a", "a_size", "a_row"), "set_id")
        .join(rows.toDF("hub", "b", "b_size", "b_row"), "hub").select("a", "b", "a_size", "a_row", "b_size", "b_row"))
    links = _verified(documents, compared.mapInArrow(_pass_bound, "a long, b long"))

    # Blocks whose members are not all connected yet: compare the members of different components.
    known = materialize(connected_components(links))
    labelled = materialize(sets.join(known, "id", "left").select("set_id", "id", "size", "row", F.coalesce("component", "id").alias("component")))
    placed = materialize(members.join(labelled.select("set_id", "component"), "set_id").select("key", "set_id", "component"))
    open_blocks = materialize(placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    ).where("low <> high and members > 2").select("key", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("blocks")))
    waiting = placed.join(open_blocks, "key").join(labelled.drop("component"), "set_id")
    own = waiting.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    cells = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", F.least("block", "other").alias("row_block"), F.greatest("block", "other").alias("column_block"),
        "block", "id", "size", "row", "component")
    cells = materialize(cells)
    calls = (cells.agg(F.sum(F.length("row") + 100)).first()[0] or 0) // CALL_BYTES + 1
    pairs = cells.groupBy(F.pmod(F.xxhash64("key", "row_block", "column_block"), F.lit(calls)).alias("call")).applyInArrow(
        _block_products, "a long, b long")
    more = _verified(documents, pairs.distinct())

    final = connected_components(links.unionByName(more))
    named = materialize(sets.join(final, "id", "left").select("set_id", F.coalesce("component", "id").alias("component")))
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def remove_similar(documents: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest ``doc_id``, with all its columns."""
    others = materialize(shingle_components(documents).where("doc_id <> component_id").select("doc_id"))
    return documents.join(bounded_broadcast(others), "doc_id", "left_anti").select(*documents.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the component of similar documents it is in."""
    return shingle_components(spark.read.parquet(f"{folder}/documents.parquet"))
