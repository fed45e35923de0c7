"""Repeated passages against comparing all windows one by one."""

import hashlib
import random
import re

import numpy as np
import pytest

from cadastra.llm import repeats
from cadastra.llm.repeats import WINDOW, document_passages, grams, remove_repeated_passages, symbol_places

SCHEMA = "text string, doc_id long, spans int"


def plain_removal(texts):
    """Number of words, number of removed ones and the rest, by looking at every window of every text."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][at : at + WINDOW]), i)
    result = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - WINDOW + 1) if first[tuple(own[at : at + WINDOW])] < i for k in range(WINDOW)}
        result[i] = len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)
    return result


def made_up_texts(draw, count):
    """Texts of few words with shared passages of all lengths, long runs of one word, copies and odd white space."""
    passages = [[draw.choice("abcdefgh") * draw.choice((1, 1, 2)) for _ in range(draw.choice((11, 13, 14, 20, 60)))] for _ in range(12)]
    passages += [["x"] * 13, ["x"] * 30, ["a", "b"] * 9, ["a", "a", "b"] * 7]
    texts = {}
    for i in range(count):
        words = []
        for _ in range(draw.randrange(6)):
            passage = draw.choice(passages)
            start = draw.randrange(4)
            words += passage[start : len(passage) - draw.randrange(4)] + [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice((0, 1, 5, 30)))]
        texts[draw.randrange(10 ** 9)] = draw.choice((" ", " ", "\n", " \t\x0b", "  ")).join(words)
    return texts


@pytest.mark.parametrize("block", [200, repeats.BLOCK_BYTES])
def test_removal_equals_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "PART_BYTES", 2_000)
    texts = made_up_texts(random.Random(block), 150) | {-5: None, -4: "", -3: " \n", -2: "A b " * 20, -1: "a b " * 20, 7: "É é " * 15}
    rows = [(t, i, 0) for i, t in texts.items()]
    result = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in result} == plain_removal(texts)
    assert len(result) == len(texts)


def test_equal_windows_hang_on_equal_names():
    draw = random.Random(2)
    for _ in range(60):
        texts = [t.split() for t in made_up_texts(draw, 12).values()]
        words = np.array([hash(w) & (1 << 63) - 1 for t in texts for w in t], np.uint64)
        bounds = np.cumsum([0, *map(len, texts)])
        names = {}
        windows = grams(words, WINDOW)
        count = 0
        for place in symbol_places(words, bounds, np.arange(len(texts))):
            for at in range(place["at"], place["at"] + place["more"] + 1):
                names.setdefault(int(windows[bounds[place["doc"]] + at]), set()).add(int(place["name"]))
                count += 1
        assert count == sum(max(0, len(t) - WINDOW + 1) for t in texts)
        assert all(len(n) == 1 for n in names.values())


def test_empty_table_and_digest(spark, scratch):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    spark.createDataFrame([("a  b", 1, None), (None, 2, None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in document_passages(spark, scratch).collect()}
    assert rows == {1: (2, 0, hashlib.sha256(b"a b").hexdigest()), 2: (0, 0, hashlib.sha256(b"").hexdigest())}
