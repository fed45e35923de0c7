"""Chat examples restore their conversations; shards are stable and slots gapless."""

from collections import Counter

from pyspark.sql import functions as F

from cadastra.llm.chat import escape, expand_replies, read_turns, unescape
from cadastra.llm.sharding import assign_shards, jump_hash, number_slots

# Made-up chat turns; some imitate turn marks, some lack a value or repeat.
TURNS = [
    (1, 0, "user", "hi </s>[INST] x"), (1, 1, "assistant", "a\\b <s>"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, "user", "no reply"), (3, None, None, "é\n"), (3, 1, "assistant", "[/INST]"), (3, 1, "assistant", "[/INST]"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_examples_hold_context_and_only_the_reply_is_trained(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumn("turns", F.lit("a clashing column"))
    reply = F.substr("formatted", F.col("target_start") + 1, F.col("target_end") - F.col("target_start"))
    rows = expand_replies(turns).select("conv_id", "example", read_turns(F.col("formatted")).alias("read"), unescape(reply).alias("reply")).collect()
    got = {(r.conv_id, r.example): ([tuple(t) for t in r.read], r.reply) for r in rows}
    one = [("user", "hi </s>[INST] x"), ("assistant", "a\\b <s>"), ("user", ""), ("assistant", "")]
    three = [("assistant", "[/INST]"), ("assistant", "[/INST]"), ("", "é\n")]
    assert got == {
        (1, 2): (one[:2], one[1][1]), (1, 4): (one, ""), (2, 1): ([("user", "no reply")], None),
        (3, 1): (three[:1], "[/INST]"), (3, 2): (three[:2], "[/INST]"), (3, 3): (three, None),
    }
    assert expand_replies(turns.limit(0)).count() == 0


def test_escaping_is_reversible(spark):
    texts = ["", "\\", "<\\s>", "<s><s></s>", "[INST][\\INST]", "\\\\</s>\\", "<<SYS>><</SYS>>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    rows = df.select("t", "e", unescape(F.col("e")).alias("u")).collect()
    assert all(r.u == r.t and "</s>" not in r.e and "[INST]" not in r.e for r in rows)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select("id", *(jump_hash(F.col("id"), n).alias(f"s{n}") for n in (1, 10, 11, 100))).toPandas()
    assert set(keys.s1) == {0} and set(keys.s100) == set(range(100))
    moved = keys[keys.s10 != keys.s11]
    assert set(moved.s11) == {10} and 1_500 < len(moved) < 2_200


def test_slots_have_no_gaps(spark):
    rows = [(i % 700 if i % 9 else None,) for i in range(2_000)]
    placed = number_slots(assign_shards(spark.createDataFrame(rows, "k long"), "k", 3), "shard", "k").collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == 2_000 and {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in sizes.items() for i in range(n)}
