"""Operators that compare rows, against brute force on small tables built here."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cadastra.operators.components import connected_components
from cadastra.llm.decontamination import find_contamination, remove_contaminated
from cadastra.llm.nearest import largest_products, quantised
from cadastra.llm.similarity import remove_similar, shingle_components
from cadastra.llm.warc import read_archives, write_archives


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def _near_copies(count, words, rng):
    base = [f"w{rng.randrange(10_000)}" for _ in range(words)]
    copies = []
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(words)] = f"n{rng.randrange(10_000)}"
        copies.append(" ".join(copy))
    return copies


def test_similar_documents_are_exactly_those_of_brute_force(documents):
    rng = random.Random(4)
    texts = [t for words in (6, 9, 30, 90, 91, 400) for t in _near_copies(25, words, rng)]
    texts += [None, "", " ", "a b", "A  b", "a b c", "a b c d e", "z " * 2_000] + texts[:3]
    rng.shuffle(texts)
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(documents(texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}
    assert {r.doc_id for r in remove_similar(documents(texts)).collect()} == set(component)
    assert shingle_components(documents([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert len(rows) == 41 + 30 + 2


def test_items_inside_documents(spark, documents):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3_000)]
    item = " ".join(rng.sample(words, 40))
    long = " ".join(rng.choices(words, k=4_000))
    changed = item.split()
    changed[20] = "other"
    half = " ".join(item.split()[:20])
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "two words"), (5, "")], "item_id long, text string")
    table = documents([f"{long} {item.upper()}, {long}", " ".join(changed), f"{long} {half}", long, None, "", "Two words!", "two words more"])
    found = {(r.doc_id, r.item_id) for r in find_contamination(table, items).collect()}
    assert found == {(0, 1), (0, 2), (1, 1), (1, 2), (6, 4), (7, 4)}
    assert {r.doc_id for r in remove_contaminated(table, items).collect()} == {2, 3, 4, 5, 7}
    assert find_contamination(table, items.limit(0)).count() == find_contamination(table.limit(0), items).count() == 0


def test_short_items_inside_longer_documents(spark, documents):
    items = spark.createDataFrame([(n, " ".join("abcdef"[:n])) for n in range(1, 7)], "item_id long, text string")
    table = documents(["x y A, b; c d z z z", "a b", "z z z z z", "b a c", "x a b c d e f"])
    found = {(r.doc_id, r.item_id, r.item_words, r.document_words) for r in find_contamination(table, items).collect()}
    assert found == {*((0, n, n, 9) for n in range(1, 5)), (1, 1, 1, 2), (1, 2, 2, 2), (3, 1, 1, 3), *((4, n, n, 7) for n in range(1, 7))}
    assert {r.doc_id for r in remove_contaminated(table, items).collect()} == {0, 2, 3}


def test_largest_products(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[0][1]) for i in range(9)] + [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")])]
    table = spark.createDataFrame(vectors, "vec_id long, v array<double>").select("vec_id", quantised(F.col("v")).alias("vector"))
    got = sorted(tuple(r) for r in largest_products(table.where("vec_id % 50 = 0"), table, 5).collect())
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors if i < 500}
    want = []
    for query in range(0, 401, 50):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want
    few = table.where("vec_id < 3")
    assert largest_products(few, few, 5).count() == 6 and largest_products(few.limit(0), few, 5).count() == 0


def test_archives_store_each_payload_once(spark, scratch):
    # Made-up pages; one imitates the end of a record.
    pages = [(5, "http://x/\r\nA: b", "a\r\n\r\nWARC/1.1\r\né"), (9, None, "a\r\n\r\nWARC/1.1\r\né"), (3, "u", None), (7, "u", ""), (8, "u", "p" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("block", F.lit(1))
    write_archives(table, f"{scratch}/warc")
    rows = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        5: ("response", None), 9: ("revisit", 5), 3: ("response", None), 7: ("revisit", 3), 8: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[page_id].payload in (None, html or "")
    write_archives(table.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_empty_vectors_have_products_of_zero(spark):
    vectors = spark.createDataFrame([(1, []), (2, []), (3, None)], "vec_id long, vector array<long>")
    assert sorted(map(tuple, largest_products(vectors, vectors, 5).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
