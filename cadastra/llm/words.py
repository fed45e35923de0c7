"""Words of whole texts as 64-bit hashes, worked out for many texts at once in numpy.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as lower case unless asked otherwise.  Two different words share a
hash with a probability of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are worked on at once; a longer text is taken alone.
TEXT_BYTES = 1 << 18
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
UNCHANGED = np.arange(256, dtype=np.uint64)
LOWER = UNCHANGED + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``TEXT_BYTES`` of text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        parts = np.cumsum(sizes) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(parts, prepend=-1)) if len(parts) else []
        for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and where each text's words start (one entry more than texts).

    Without ``lower``, words that differ in case differ.  Long texts are worked
    on in pieces of about ``TEXT_BYTES`` that end at a blank, so that beside the
    text only its hashes grow with its length.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    values = LOWER if lower else UNCHANGED
    hashes, words, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(data):
        stop = _after_blank(data, start + TEXT_BYTES)
        first, last = np.searchsorted(at, (start, stop))
        found, begins = _piece_hashes(data[start:stop], at[first:last] - start, values)
        hashes.append(found)
        words.append(begins + start)
        start = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(words), at)


def _after_blank(data: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that follows a blank, or the end."""
    while at < len(data):
        blanks = np.flatnonzero(IS_SPACE[data[at - 1 : at - 1 + TEXT_BYTES]])
        if len(blanks):
            return at + int(blanks[0])
        at += TEXT_BYTES
    return len(data)


def _piece_hashes(data: np.ndarray, firsts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``; texts start at ``firsts``."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    letters = np.flatnonzero(inside)
    words = np.flatnonzero(begins)
    if not len(words):
        return np.empty(0, np.uint64), words
    heads = np.searchsorted(letters, words)
    lengths = np.diff(heads, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    factors = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.add.reduceat((values[data[letters]] + np.uint64(1)) * factors[place], heads)
    return mix(sums + lengths.astype(np.uint64)), words


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted; shorter texts are one shingle, wordless ones none."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    rows = hashes.copy()
    for i in range(1, min(words, len(hashes))):
        rows[:-i] = rows[:-i] * factor + hashes[i:]
    rows = mix(rows)
    sets = []
    for start, stop in zip(bounds, bounds[1:], strict=False):
        if stop - start >= words or start == stop:
            sets.append(distinct(rows[start : max(start, stop - words + 1)]))
        else:
            whole = np.array([stop - start], np.uint64)
            for at in range(start, stop):
                whole = mix(whole * factor + hashes[at : at + 1])
            sets.append(whole)
    return sets
