"""Vector codes against a plain search through all entries, with Python's whole numbers."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cadastra.llm.codes import ENTRIES, PARTS, ROUNDS, Codebook, codebook_digest, embedding_codes, encode_vectors, train_codebooks
from cadastra.llm.nearest import quantised

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows):
    """Ids, codes and errors by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // PARTS
    cut = {i: [v[p * width : (p + 1) * width] for p in range(PARTS)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:ENTRIES]] for p in range(PARTS)]

    def assign(i, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut[i][p], e, strict=True)), n) for n, e in enumerate(books[p]))

    for _ in range(ROUNDS):
        members = [{} for _ in books]
        for i in cut:
            for p in range(PARTS):
                members[p].setdefault(assign(i, p)[1], []).append(cut[i][p])
        for p, groups in enumerate(members):
            for n, group in groups.items():
                books[p][n] = [sum(c) // len(group) for c in zip(*group, strict=True)]
    found = {i: [assign(i, p) for p in range(PARTS)] for i in cut}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, np.array(books)


def test_codes_equal_a_plain_search(spark, scratch):
    draw = random.Random(5)
    rows = [(i, [draw.choice((-1.0, -0.5, 0.0, 0.25, draw.uniform(-2, 2))) for _ in range(8)], draw.choice((None, 1, 2))) for i in range(400)]
    rows += [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 2), (903, [float("inf")] * 8, None)]
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(f"{scratch}/embeddings.parquet")
    expected, books = plain_codes(rows)
    result = embedding_codes(spark, scratch).collect()
    assert {r.vec_id: (r.code, r.error) for r in result} == expected and len(result) == 400
    assert {r.codebooks_sha256 for r in result} == {codebook_digest(books)}
    label = {i: l for i, _, l in rows}
    for r in result:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[r.vec_id])


def test_lowest_number_among_equal_distances():
    entries = np.array([[4, 0], [0, 4], [2, 2], [2, 2], [-4, 0]])
    found, distance = Codebook(entries).nearest(np.array([[3, 3], [2, 2], [0, 0], [100, -100]]))
    assert found.tolist() == [2, 2, 2, 0] and distance.tolist() == [2, 0, 8, 96 * 96 + 10_000]


def test_no_few_and_uneven_vectors(spark, scratch):
    empty = spark.createDataFrame([], EMBEDDINGS)
    empty.write.parquet(f"{scratch}/embeddings.parquet")
    assert embedding_codes(spark, scratch).count() == 0
    # Repeated ids, an empty vector, one that is too short, and a column named like a result.
    rows = [(1, [1.0] * 8, 7), (1, [1.0] * 8, 7), (2, [], 8), (3, [0.5] * 3, 9)]
    vectors = spark.createDataFrame(rows, EMBEDDINGS).select("vec_id", quantised(F.col("embedding"), 1024).alias("vector"), F.col("label").alias("kept"))
    coded = encode_vectors(vectors, train_codebooks(vectors), keep=("kept",)).collect()
    assert sorted((r.vec_id, r.kept) for r in coded) == [(1, 7), (1, 7), (2, 8), (3, 9)]
    assert all(r.error == 0 for r in coded)
