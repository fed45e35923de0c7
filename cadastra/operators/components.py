"""Connected components of a graph of links, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id; the component is the smallest id reachable.

    ``links`` holds ids ``a, b`` in any direction; repeated and NULL links and
    links to itself are fine.  Each pass hangs every id's neighbours on the
    smallest of them (alternating "large star" and "small star" steps), until
    a pass changes nothing.  An id with very many links is aggregated before
    it is shuffled and split in the joins; nothing is collected.
    """
    edges = materialize(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")))
        large = materialize(_distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))))
        least = materialize(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(_distinct(small.unionByName(least.select("a", F.col("least").alias("b")))))


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()
