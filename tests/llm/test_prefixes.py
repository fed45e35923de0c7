"""The shared beginnings of conversations against counting all of them one by one."""

import hashlib
import random

from cadastra.llm.prefixes import ROOT, Trie, conversation_turns, fattest, shared_beginnings

TURNS = "conv_id long, turn long, role string, text string"


def plain_nodes(conversations):
    """Every beginning with its numbers, from the definition."""
    members = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                  leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_plain_counting(spark):
    # Made-up turns of few different texts, so that many beginnings are shared.
    draw = random.Random(3)
    conversations = {i: [(draw.choice(("user", "assistant")), draw.choice(("", "a", "é"))) for _ in range(draw.choice((1, 2, 3, 9)))] for i in range(150)}
    conversations |= {i: [("user", "a")] * 40 for i in range(200, 230)} | {300: [("user", "a")] * 33}
    rows = [(i, n, r or None, t or None) for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    result = shared_beginnings(conversation_turns(spark.createDataFrame(rows, TURNS).repartition(5)))
    assert result.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in result.collect()]
    assert set(found) == plain_nodes(conversations) and len(found) == len(set(found))


def test_order_of_turns_and_odd_rows(spark):
    rows = [(1, 2, "b", "x"), (1, None, "z", "x"), (1, 2, "a", "y"), (1, 2, "a", "y"), (None, 1, "a", "y")]
    turns = conversation_turns(spark.createDataFrame(rows, TURNS)).first().turns
    digest = [hashlib.md5(f"1:{t}".encode()).digest() for t in ("zx", "ay", "ay", "bx")]
    assert [bytes(t.digest) for t in turns] == digest
    none = spark.createDataFrame([], TURNS)
    assert shared_beginnings(conversation_turns(none)).count() == 0
    bare = spark.createDataFrame([(4, None), (2, [])], "conv_id long, turns array<struct<digest: binary, size: long>>")
    assert [tuple(r)[:7] for r in shared_beginnings(bare).collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_exit_nodes_in_any_order_of_insertion():
    draw = random.Random(8)
    for _ in range(200):
        paths = [[ROOT, *(("".join(p)).encode() for p in _beginnings([draw.choice("ab") * draw.choice((1, 1, 6)) for _ in range(draw.randrange(6))]))]
                 for _ in range(12)]
        trie = Trie()
        for at in range(0, 12, 3):
            trie.insert([(path, [at, 1]) for path in paths[at : at + 3]])
        counts = {path[depth]: sums[1] for path, depth, sums in trie.expand()}
        expected = {}
        for path in paths:
            for name in path:
                expected[name] = expected.get(name, 0) + 1
        assert counts == expected


def _beginnings(words):
    letters = list("".join(words))
    return [letters[: i + 1] for i in range(len(letters))]


def test_fattest_number():
    for low in range(40):
        for high in range(low + 1, 70):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
