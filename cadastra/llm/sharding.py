"""Sharding by jump consistent hashing.

The shard follows from the key and the number of shards alone: no table of
shards is kept, and with one shard more only the rows of the new one move.
Method: Lamping and Veach, "A fast, minimal memory, consistent hash
algorithm" (2014), with Spark's xxhash64 as the source of draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Jumps tried before looking whether more are needed; log(shards) are, on average.
JUMPS = 32
# A shard's rows are numbered in so many independent groups.
SLOT_GROUPS = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of each key; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(state["key"], state["next"]), 33) + 1
        following = F.floor((state["next"] + 1) * F.lit(float(1 << 31)) / draw)
        moved = F.struct(state["key"].alias("key"), state["next"].alias("shard"), following.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def jumps(state: Column, _: Column) -> Column:
        return F.when(state["next"] < shards, F.aggregate(F.sequence(F.lit(1), F.lit(min(JUMPS, shards))), state, jump)).otherwise(state)

    start = F.struct(F.xxhash64(key).alias("key"), F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    rounds = F.sequence(F.lit(1), F.lit(-(-shards // JUMPS)))
    return F.aggregate(rounds, start, jumps, lambda state: state["shard"].cast("int"))


def number_slots(df: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without a gap.

    A shard may hold any share of the rows, so no task sees a whole one: rows
    are numbered within groups by hash of the key, and each group starts where
    the counts of those before it end.  Rows with equal keys, and NULL keys,
    get different slots in no fixed order.
    """
    group = F.pmod(F.xxhash64(key), F.lit(SLOT_GROUPS)).cast("int")
    grouped = df.withColumn("_group", group)
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy(shard, "_group").agg(F.count("*").alias("_rows")).select(
        F.col(shard).alias("_shard"), F.col("_group").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_group").orderBy(key)
    numbered = grouped.withColumn("_at", F.row_number().over(within) - 1)
    joined = numbered.join(starts, F.col(shard).eqNullSafe(F.col("_shard")) & F.col("_group").eqNullSafe(F.col("_of")))
    return joined.withColumn(slot, F.col("_start") + F.col("_at")).drop("_group", "_at", "_shard", "_of", "_start")


def assign_shards(df: DataFrame, key: str, shards: int, shard: str = "shard") -> DataFrame:
    """Add the shard of every row; all rows and other columns stay, a column named ``shard`` is replaced."""
    return df.withColumn(shard, jump_hash(F.col(key), shards))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document, with its size, checksum, slot, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus 1 for its end; NULL counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(assign_shards(documents, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
