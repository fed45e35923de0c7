"""Scoring texts with a bigram language model kept in a log-frequency Bloom filter.

Counts are quantised to powers of ``BASE``.  For a count of level ``q`` the
filter holds the n-gram paired with each of 1 to ``q``, so its level is found
by asking for one pair after another until the filter says no.  The filter
takes about a byte for each distinct n-gram and never forgets one; it can only
take a count for too high.  Method: Talbot and Osborne, "Smoothed Bloom filter
language models" (2007).

The filter consists of independent segments.  As many as ``PART_BYTES`` allows
are sent to the workers at once; a larger model is asked in several passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.words import mix, text_batches, word_hashes
from cadastra.operators.common import materialize

BASE = 1.5
BITS_PER_ENTRY, PROBES = 8, 4
MASK = np.left_shift(1, np.arange(8)).astype(np.uint8)
# Level of the largest 64-bit count.
HIGHEST = 108
# Filter bytes that a worker holds at once.
PART_BYTES = 128 << 20
# Training tokens whose n-grams share a segment of the filter.
SEGMENT_TOKENS = 1 << 16
# Weight of the single word's probability against the counts of pairs, in tokens.
PRIOR = 200.0
# Words with at least this share of all tokens are looked up in a table sent to the workers: a million at most.
FREQUENT = 2.0**-20
# Texts counted together before they are shuffled, in pieces of a megabyte.
PIECES = 8

START, END = np.uint64(0x6A09E667F3BCC908), np.uint64(0xBB67AE8584CAA73B)
PAIR = np.uint64(0x9E3779B97F4A7C15)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text starts."""
    words, bounds = word_hashes(batch.column("text"))
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _histories(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before = np.concatenate(([START], tokens[:-1])) if len(tokens) else tokens
    before[bounds[:-1]] = START
    return before


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * PAIR + tokens)


def _counted(pieces: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values of several pieces together, with how often they occur."""
    held: list[np.ndarray] = []
    for piece in pieces:
        held.append(piece)
        if len(held) == PIECES:
            yield np.unique(np.concatenate(held), return_counts=True)
            held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, times in _counted(_tokens(batch)[0] for batch in text_batches(batches)):
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "times"])


def _segment(grams: np.ndarray, segments: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _at_level(grams: np.ndarray, level: int) -> np.ndarray:
    """A hash of each n-gram paired with a level."""
    x = (grams + np.array([level], np.uint64) * PAIR) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _place(pairs: np.ndarray, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """The bit that a probe for such a pair looks at, in a segment of so many bits (fewer than 2^32)."""
    step = pairs << np.uint64(32) | np.uint64(1)
    return (pairs + step * np.uint64(probe) >> np.uint64(32)) * bits >> np.uint64(32)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """Level of each count from 1 on."""
    return 1 + np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(np.int64)


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The middle of the whole numbers at a level, 0 for level 0."""
    low = np.ceil(BASE ** (levels - 1.0) - 1e-9)
    return np.where(levels > 0, (low + np.maximum(low, np.ceil(BASE ** (levels + 0.0) - 1e-9) - 1)) / 2, 0.0)


def _count_grams(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    def grams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, bounds = _tokens(batch)
        return np.concatenate((tokens, _pairs(_histories(tokens, bounds), tokens)))

    for found, times in _counted(grams(batch) for batch in text_batches(batches)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(_segment(found, segments)), pa.array(found.view(np.int64)), pa.array(times)], names=["segment", "gram", "times"])


def _build_segments(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    """The filter's segments, from all counts of their n-grams."""
    held = [(batch.column("gram").to_numpy(), batch.column("times").to_numpy()) for batch in batches]
    if not sum(len(grams) for grams, _ in held):
        return
    grams, times = (np.concatenate(column) for column in zip(*held, strict=True))
    grams = grams.view(np.uint64)
    order = np.argsort(grams)  # segments are ranges of hashes
    grams, times = grams[order], times[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    grams, levels = grams[first], levels_of(np.add.reduceat(times, first))
    segment = _segment(grams, segments)
    cuts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    for start, stop in zip(cuts, [*cuts[1:], len(grams)], strict=True):
        some, level_of = grams[start:stop], levels[start:stop]
        field = np.zeros((int(level_of.sum()) * BITS_PER_ENTRY + 7) // 8 * 8, np.bool_)
        for level in range(1, int(level_of.max()) + 1):
            some, level_of = some[level_of >= level], level_of[level_of >= level]
            pairs = _at_level(some, level)
            for probe in range(PROBES):
                field[_place(pairs, probe, np.uint64(len(field)))] = True
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array([segment[start]], pa.int64()), "bits": pa.array([np.packbits(field, bitorder="little").tobytes()], pa.binary())})


class Filter:
    """Some of the filter's segments; n-grams of the others have level 0 here."""

    def __init__(self, segments: int, rows: list[tuple[int, bytes]]):
        self.segments = segments
        self.sizes, self.starts = np.zeros(segments, np.uint64), np.zeros(segments, np.uint64)
        lengths = np.array([len(bits) for _, bits in rows], np.int64)
        here = np.array([segment for segment, _ in rows], np.int64)
        self.sizes[here], self.starts[here] = lengths * 8, (np.cumsum(lengths) - lengths) * 8
        self.bits = np.frombuffer(b"".join(bits for _, bits in rows), np.uint8)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Ask for one level of each n-gram after another, as long as the filter has it."""
        found = np.zeros(len(grams), np.uint8)
        segment = _segment(grams, self.segments)
        at = np.flatnonzero(self.sizes[segment] > 0)
        asked, level = [at, grams[at], self.sizes[segment[at]], self.starts[segment[at]]], 1
        while len(asked[0]) and level <= HIGHEST:
            # The first probe alone rules out most; the others are made together.
            for probes in ((0,), range(1, PROBES)):
                _, some, sizes, starts = asked
                pairs, held = _at_level(some, level), np.ones(len(some), np.bool_)
                for probe in probes:
                    bit = (starts + _place(pairs, probe, sizes)).view(np.int64)
                    held &= self.bits.take(bit >> 3, mode="clip") & MASK.take(bit & 7, mode="clip") != 0
                asked = [x[held] for x in asked]
            found[asked[0]] = level
            level += 1
        return found


def _levels(batch: pa.RecordBatch, tokens: np.ndarray, bounds: np.ndarray, part: Filter) -> np.ndarray:
    """Levels of each token's pair and word: those from earlier passes and those that this part has."""
    grams, back = np.unique(np.concatenate((_pairs(_histories(tokens, bounds), tokens), tokens)), return_inverse=True)
    levels = part.levels(grams)[back].reshape(2, -1)
    if "levels" in batch.schema.names:
        before = [np.frombuffer(row, np.uint8).reshape(2, -1) for row in batch.column("levels").to_pylist()]
        levels = np.maximum(levels, np.concatenate(before, axis=1))
    return levels


def train(documents: DataFrame) -> dict:
    """Count words and fill the filter from all texts of ``documents``; NULL texts are empty ones."""
    texts = documents.select("text")
    words = materialize(texts.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("count")))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    segments = max(1, total // SEGMENT_TOKENS)
    grams = texts.mapInArrow(lambda batches: _count_grams(batches, segments), "segment long, gram long, times long").repartition("segment")
    filled = materialize(grams.mapInArrow(lambda batches: _build_segments(batches, segments), "segment long, bits binary"))
    end = words.where(F.col("word") == int(END.astype(np.int64))).first()
    return {"words": words, "tokens": total, "distinct": distinct, "segments": segments, "filter": filled, "texts": end["count"] if end else 0}


def _parts(model: dict) -> Iterator[list[tuple[int, bytes]]]:
    """The filter in parts of about ``PART_BYTES``."""
    size = model["filter"].agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    for part in range(parts):
        low, high = (model["segments"] * i // parts for i in (part, part + 1))
        yield [(row["segment"], bytes(row["bits"])) for row in model["filter"].where(F.col("segment").between(low, high - 1)).toLocalIterator()]


def score(documents: DataFrame, model: dict) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every whole text.

    ``base_score`` is the text's log10 probability by single words with
    add-one smoothing and exact counts.  ``score`` is the bigram model's,
    whose counts come from the filter.  Both include the end of the text, so
    NULL, empty and blank texts have one token.  ``doc_id`` must be distinct;
    other columns are ignored.

    Exact counts of frequent words are sent to the workers: at most
    ``1 / FREQUENT`` words can be frequent.  The others are joined, counted
    by text first.
    """
    context = documents.sparkSession.sparkContext
    tokens, segments = model["tokens"], model["segments"]
    frequent = model["words"].where(F.col("count") >= max(1, tokens * FREQUENT)).toArrow()
    order = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    table = context.broadcast(tuple(frequent[c].to_numpy()[order] for c in ("word", "count")))
    smallest = math.log10(tokens + model["distinct"] + 1)

    def ask(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = Filter(segments, shared.value)
            for batch in text_batches(batches):
                found, bounds = _tokens(batch)
                levels = _levels(batch, found, bounds, part)
                rows = [levels[:, start:stop].tobytes() for start, stop in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(rows, pa.binary())], names=["doc_id", "text", "levels"])
        return run

    def finish(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, (words, counts) = Filter(segments, shared.value), table.value
            words = words.view(np.uint64)
            for batch in text_batches(batches):
                found, bounds = _tokens(batch)
                pair, word = counts_of(_levels(batch, found, bounds, part).astype(np.int64))
                history = np.concatenate(([0.0], word[:-1]))
                history[bounds[:-1]] = model_texts
                single = (word + 1) / (tokens + distinct + 1)
                logs = np.log10((np.minimum(pair, history) + PRIOR * np.minimum(single, 1)) / (history + PRIOR))

                at = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
                common = words[at] == found if len(words) else np.zeros(len(found), np.bool_)
                exact = np.zeros(len(found))
                exact[common] = np.log10(counts[at[common]] + 1)
                ids = batch.column("doc_id").to_numpy()
                sums = [np.add.reduceat(column, bounds[:-1]) for column in (exact, common.astype(np.int64), logs)]
                yield rows(mix(ids.view(np.uint64) ^ START), ids, np.zeros(len(ids), np.int64), np.diff(bounds), *sums)

                rare = np.flatnonzero(~common)
                of = np.searchsorted(bounds, rare, side="right") - 1
                by = np.lexsort((found[rare], of))
                of, rest = of[by], found[rare][by]
                first = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (rest[1:] != rest[:-1])))) if len(of) else by
                nothing = np.zeros(len(first))
                yield rows(rest[first], ids[of[first]], np.diff(first, append=len(of)), nothing.astype(np.int64), nothing, nothing.astype(np.int64), nothing)
        return run

    def rows(*columns: np.ndarray) -> pa.RecordBatch:
        names = ["word", "doc_id", "times", "n_tokens", "exact", "known", "score"]
        return pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), *map(pa.array, columns[1:])], names=names)

    distinct, model_texts = model["distinct"], model["texts"]
    asked, waiting = documents.select("doc_id", "text"), None
    for part in _parts(model):
        if waiting is not None:
            asked = materialize(asked.mapInArrow(ask(waiting), "doc_id long, text string, levels binary"))
        waiting = context.broadcast(part)
    parts = asked.mapInArrow(finish(waiting), "word long, doc_id long, times long, n_tokens long, exact double, known long, score double")
    count = F.coalesce("count", F.lit(0))
    return parts.join(model["words"], "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("exact") + F.col("times") * F.log10(count + 1)).alias("exact"),
        F.sum("score").alias("score"),
    ).select("doc_id", "n_tokens", "n_known", (F.col("exact") - F.col("n_tokens") * smallest).alias("base_score"), "score")


def is_held_out(doc_id: Column) -> Column:
    """A seventh of the documents, which the model does not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents.where(~is_held_out(F.col("doc_id"))))
    return score(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
