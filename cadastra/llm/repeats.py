"""Passages that several documents share, found by recompression and removed from all documents but the first.

Looking up every window of words in every other document would move all of
them through a shuffle.  Recompression picks the few places that need it:

1. In each document runs of equal words, and then in ``ROUNDS`` rounds pairs of
   neighbours, are replaced by symbols.  A symbol's name follows from what it
   stands for, and whether two neighbours are a pair follows from their names.
   So all tasks name alike without asking each other, and a passage that two
   documents share has the same symbols in both, but for a few at its ends
   (:func:`recompress`).
2. Every window hangs on the first symbol that only words inside it decide.
   Symbols are looked up in all documents, together with the words next to
   them.  One that a single document has rules out all its windows.
3. The windows of shared symbols, hardly more than those that really repeat,
   are compared as a whole.

Both lookups deal names to parts of bounded size.  A task first compares the
documents it holds, and asks for a name that many of them share only once or
twice, so a passage in a third of all documents overloads no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.words import mix, text_batches, word_hashes

WINDOW = 13
ROUNDS = 3
# Words next to a symbol that are looked up with it.
NEXT_WORDS = 8
# Bytes of text whose names make up one part of a lookup, and that a task compares by itself.
PART_BYTES = BLOCK_BYTES = 1 << 24
# A window, or several in a row, under one name: the document, the first window's place, and how many follow it.
PLACE = np.dtype([("name", "u8"), ("doc", "i8"), ("at", "i4"), ("more", "i1"), ("known", "?")])
SPAN = np.dtype([("at", "i4"), ("more", "i1")])
PARTED = "part long, places binary"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def grams(words: np.ndarray, length: int) -> np.ndarray:
    """Names of the runs of ``length`` words from each place on; the last places are worthless."""
    names = words.copy()
    for i in range(1, min(length, len(words))):
        names[:-i] = names[:-i] * FACTOR + words[i:]
    return mix(names)


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after some rounds, and the words ``[low, high)`` that alone decide each one.

    ``text`` numbers the text of each word; no symbol crosses texts.  Symbols
    next to a text's end depend on words outside it.
    """
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(words))
    length = (high - low).astype(np.uint64)
    names, text = np.where(length > 1, mix(words[low] + length), words[low]), text[low]
    low, high = low - 1, high + 1
    for number in range(rounds):
        # Half of all names can only open a pair, the others only close one.
        closes = (mix(names ^ np.uint64(number + 1)) >> np.uint64(63)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = ~closes[:-1] & closes[1:] & (text[1:] == text[:-1])
        alone = closes.copy()
        alone[1:] &= ~pair[:-1]
        # Opening symbols depend on the next one, closing ones without a partner on the one before.
        wider_low, wider_high = low.copy(), high.copy()
        wider_high[:-1] = np.where(closes[:-1], high[:-1], high[1:])
        wider_low[1:] = np.where(alone[1:], low[:-1], low[1:])
        named = names.copy()
        first = np.flatnonzero(pair)
        named[first] = mix(mix(names[first]) + names[first + 1] * FACTOR)
        kept = np.ones(len(names), bool)
        kept[1:] = ~pair[:-1]
        names, text, low, high = named[kept], text[kept], wider_low[kept], wider_high[kept]
    return names, low, high


def symbol_places(words: np.ndarray, bounds: np.ndarray, docs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The symbols that the windows of some texts hang on, each with its windows; the others hang on themselves."""
    text = np.repeat(np.arange(len(docs)), np.diff(bounds))
    starts = np.flatnonzero(text[: -window + 1] == text[window - 1 :]) if len(words) >= window else np.empty(0, np.int64)
    if not len(starts):
        return np.empty(0, PLACE)
    names, low, high = recompress(words, text)
    length = min(NEXT_WORDS, window)
    symbol = np.minimum(np.searchsorted(low, starts), len(low) - 1)
    inside = (low[symbol] >= starts) & (np.maximum(high[symbol], low[symbol] + length) <= starts + window)
    near = grams(words, length)
    name = np.where(inside, mix(names[symbol] + near[np.maximum(low[symbol], 0)]), grams(words, window)[starts])
    # Windows in a row that hang on the same symbol are one place.
    first = np.ones(len(starts), bool)
    first[1:] = (symbol[1:] != symbol[:-1]) | ~inside[1:] | ~inside[:-1] | (np.diff(starts) != 1)
    heads = np.flatnonzero(first)
    places = np.zeros(len(heads), PLACE)
    # Six bytes of a name will do, as what they find is compared as a whole.
    places["name"], places["doc"] = name[heads] >> np.uint64(16), docs[text[starts[heads]]]
    places["at"] = starts[heads] - bounds[text[starts[heads]]]
    places["more"] = np.diff(heads, append=len(starts)) - 1
    return places


def window_places(words: np.ndarray, bounds: np.ndarray, docs: np.ndarray, spans: list[np.ndarray], window: int = WINDOW) -> np.ndarray:
    """All windows in the spans of each text, one by one."""
    names, found = grams(words, window), []
    for start, doc, span in zip(bounds, docs, spans, strict=False):
        at = np.unique(np.repeat(span["at"] - np.cumsum(span["more"] + 1) + span["more"] + 1, span["more"] + 1) + np.arange((span["more"] + 1).sum()))
        places = np.zeros(len(at), PLACE)
        places["name"], places["doc"], places["at"] = names[start + at], doc, at
        found.append(places)
    return np.concatenate(found) if found else np.empty(0, PLACE)


def _documents_of_names(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the smallest and the largest document that has its name."""
    names, docs = places["name"].copy(), places["doc"].copy()
    order = np.argsort(names)
    names, docs = names[order], docs[order]
    heads = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))) if len(names) else order
    low, high = np.empty_like(docs), np.empty_like(docs)
    for of, ends in ((low, np.minimum), (high, np.maximum)):
        of[order] = np.repeat(ends.reduceat(docs, heads), np.diff(heads, append=len(docs))) if len(docs) else docs
    return low, high


def _dealt(places: np.ndarray, key: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """Places by the part that their key falls into, one row for each part.

    First bytes of all places stand before all second bytes, and so on: ids and
    places that hardly change from one to the next then take little room.
    """
    part = (mix(key) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    # Sorting small numbers takes time in proportion to how many there are.
    order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint64), kind="stable")
    places, part = places[order], part[order]
    heads = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else order
    runs = [run.view(np.uint8).reshape(-1, PLACE.itemsize).T.tobytes() for run in np.split(places, heads[1:])] if len(heads) else []
    return {"part": pa.array(part[heads].astype(np.int64)), "places": pa.array(runs, pa.binary())}


def _gathered(table: pa.Table) -> np.ndarray:
    """The places in the rows of one part."""
    runs = [np.frombuffer(run.as_buffer(), np.uint8).reshape(PLACE.itemsize, -1).T for run in table["places"]]
    return np.ascontiguousarray(np.concatenate(runs)).view(PLACE).ravel()


def _asked(blocks: Iterator[np.ndarray], parts: int, everyone: bool) -> Iterator[pa.RecordBatch]:
    """Deal places to parts by name; what the documents of a block settle among themselves is marked as known."""
    for places in blocks:
        low, high = _documents_of_names(places)
        places["known"] = known = (places["doc"] > low) & ((places["doc"] < high) if everyone else True)
        # Known places need no others of their name, so they are spread by document.
        yield pa.RecordBatch.from_pydict(_dealt(places, np.where(known, places["doc"].astype(np.uint64), places["name"]), parts))


def _repeated(places: DataFrame, parts: int, everyone: bool) -> DataFrame:
    """``doc_id, spans`` of the places whose name a smaller document has, or with ``everyone`` any other document."""
    def settle(table: pa.Table) -> pa.Table:
        found = _gathered(table)
        low, high = _documents_of_names(found)
        found = found[found["known"] | ((low < high) if everyone else (found["doc"] > low))]
        found["name"] = 0
        return pa.table(_dealt(found, found["doc"].astype(np.uint64), parts))

    def by_document(table: pa.Table) -> pa.Table:
        found = _gathered(table)
        found = found[np.lexsort((found["at"], found["doc"]))]
        spans = np.zeros(len(found), SPAN)
        spans["at"], spans["more"] = found["at"], found["more"]
        heads = np.flatnonzero(np.concatenate(([True], found["doc"][1:] != found["doc"][:-1])))
        return pa.table({"doc_id": found["doc"][heads], "spans": pa.array([s.tobytes() for s in np.split(spans, heads[1:])], pa.binary())})

    settled = places.groupBy("part").applyInArrow(settle, PARTED)
    return settled.groupBy("part").applyInArrow(by_document, "doc_id long, spans binary")


def _blocks(batches: Iterator[pa.RecordBatch], places: Callable[..., np.ndarray]) -> Iterator[np.ndarray]:
    """Places of about ``BLOCK_BYTES`` of text at a time."""
    held, size = [], 0
    for batch in text_batches(batches):
        hashes, bounds = word_hashes(batch.column("text"), lower=False)
        more = [_spans(s) for s in batch.column("spans")] if "spans" in batch.schema.names else None
        held.append(places(hashes, bounds, batch.column("doc_id").to_numpy(), *([more] if more else ())))
        size += batch.column("text").nbytes
        if size >= BLOCK_BYTES:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _spans(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", SPAN)


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` of all documents, with the windows that also start in a document of smaller id.

    ``spans`` is NULL for documents without any.
    """
    documents = documents.select("doc_id", "text")
    parts = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    symbols = documents.mapInArrow(lambda batches: _asked(_blocks(batches, symbol_places), parts, everyone=True), PARTED)
    shared = documents.join(_repeated(symbols, parts, everyone=True), "doc_id", "left")
    windows = shared.mapInArrow(lambda batches: _asked(_blocks(batches, window_places), parts, everyone=False), PARTED)
    return documents.join(_repeated(windows, parts, everyone=False), "doc_id", "left")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        counts, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            covered = np.zeros(len(words) + 1, np.int64)
            at = _spans(spans)["at"]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + WINDOW, -1)
            left = np.cumsum(covered)[: len(words)] == 0
            counts.append(len(words))
            removed.append(len(words) - int(left.sum()))
            kept.append(b" ".join(words if left.all() else [words[i] for i in np.flatnonzero(left)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document.

    A word goes when a run of 13 words around it also starts in a document with
    a smaller ``doc_id``; this is judged on the given texts, not on what is left
    of them.  ``kept`` holds the other words, joined by blanks.  Words are runs
    of characters other than ASCII white space and are compared exactly.

    NULL, empty and short texts keep their words.  Passages that one document
    repeats within itself stay.  ``doc_id`` must be distinct and not NULL; other
    columns are ignored.  Beside a very long text, about 50 bytes for each of
    its words are held in memory.
    """
    return repeated_windows(documents).mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats smaller ones, and a digest of the rest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
