"""Find benchmark items inside training documents.

Items are short and documents long, so what counts is containment: the share
of an item's shingles that a document holds.  Each item is represented by its
smallest shingle hashes (a bottom-k MinHash), and how many follows from its
size.  A document with the wanted share of a size-q item lacks at most
``q - needed`` of its shingles, so it must hold one of any ``q - needed + 1``:
the search misses no match.  Documents it finds are then verified by exact
containment of the shingles' words.

An item of fewer than five words is one shingle of its own length, and is
looked for among all runs of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.common import bounded_broadcast, materialize

WORDS = 5
# Least share of an item's shingles, in percent.
CONTAINED = 80


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and spacing do not count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, shingle: Callable[[Column], Column], length: int) -> Column:
    last = F.greatest(F.size(words) - (length - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: shingle(F.slice(words, i, length)))


def shingles_of(words: Column, shingle: Callable[[Column], Column], lengths: Sequence[int] = (WORDS,)) -> Column:
    """``shingle`` of all runs of each length; of all words if there are fewer; none for no words."""
    return F.when(F.size(words) > 0, F.concat(*(_runs(words, shingle, n) for n in lengths)))


def _written(words: Column) -> Column:
    return F.array_join(words, " ")


def find_contamination(documents: DataFrame, benchmark: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """Pairs of a document and an item it holds.

    The columns are ``doc_id, item_id, shared, item_shingles, containment,
    item_words, document_words``; the last two are lengths, by which callers
    can judge how much a match of a short item means.

    ``documents`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id,
    text``; other columns are ignored.  NULL and wordless texts match nothing.
    Repeated items are found each under its own id, rows repeated under one id
    count once.  Empty tables give no pairs.
    """
    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    short = items.select(F.size("words").alias("n")).where(F.col("n").between(1, WORDS - 1)).distinct().collect()
    lengths = [WORDS, *sorted(n for n, in short)]
    parts = (
        items.select("item_id", F.size("words").alias("item_words"), F.explode(F.array_distinct(shingles_of(F.col("words"), _written))).alias("shingle"))
        .groupBy("item_id", "shingle").agg(F.max("item_words").alias("item_words"))
    )
    sizes = parts.groupBy("item_id").agg(
        F.count("*").alias("item_shingles"), F.max("item_words").alias("item_words"),
        F.sort_array(F.collect_list(F.xxhash64(F.split("shingle", " ")))).alias("hashes"),
    )
    needed = F.ceil(F.col("item_shingles") * contained / 100)
    sketch = materialize(sizes.select(F.explode(F.slice("hashes", F.lit(1), (F.col("item_shingles") - needed + 1).cast("int"))).alias("hash")).distinct())
    hashes = texts.select("doc_id", F.explode(shingles_of(F.col("words"), F.xxhash64, lengths)).alias("hash"))
    found = materialize(hashes.join(bounded_broadcast(sketch), "hash", "left_semi").select("doc_id").distinct())

    wanted = materialize(parts.drop("item_words").join(sizes.drop("hashes"), "item_id"))
    suspects = texts.join(bounded_broadcast(found), "doc_id", "left_semi")
    held = suspects.select(
        "doc_id", F.size("words").alias("document_words"), F.explode(F.array_distinct(shingles_of(F.col("words"), _written, lengths))).alias("shingle"))
    return (
        held.join(bounded_broadcast(wanted), "shingle")
        .groupBy("doc_id", "item_id", "item_shingles", "item_words")
        .agg(F.count_distinct("shingle").alias("shared"), F.min("document_words").alias("document_words"))
        .where(F.col("shared") * 100 >= F.col("item_shingles") * contained)
        .select("doc_id", "item_id", "shared", "item_shingles", (F.col("shared") / F.col("item_shingles")).alias("containment"), "item_words", "document_words")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    So few words as a short item has also occur by chance: it removes a
    document only if that holds nothing else.
    """
    telling = (F.col("item_words") >= WORDS) | (F.col("document_words") == F.col("item_words"))
    found = materialize(find_contamination(documents, benchmark).where(telling).select("doc_id").distinct())
    return documents.join(bounded_broadcast(found), "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
