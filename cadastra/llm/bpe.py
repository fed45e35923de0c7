"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

A short word is held as a contiguous list of parts beside the merge ranks of
neighbouring parts.  The smallest rank is looked up again and again, the
boundary there is deleted, and only the two ranks next to it are refreshed.
That is quadratic in the word's length, so long words keep their ranks in a
heap instead; both give the same parts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cadastra.llm.rows import map_rows

VOCABULARY = "byte_bpe_50k.json"
# Words of more bytes than this are merged with a heap.
SHORT_WORD = 64
# Memory for words whose ids a task remembers; twice that with the words before them.
REMEMBERED_BYTES = 16 << 20
NO_RANK = 1 << 60

# Letters and digits of Unicode 17 that vocabularies following Unicode 16 treat as symbols: ranges of code points.
NEWER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in NEWER_CHARACTERS.split())

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{symbol}+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for the content of a byte-level BPE vocabulary file."""

    def __init__(self, vocabulary: str):
        given = json.loads(vocabulary)
        added = given["added_tokens"]
        if given["model"]["type"] != "BPE" or given["pre_tokenizer"]["type"] != "ByteLevel" or given["normalizer"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        ids, value = given["model"]["vocab"], byte_characters()
        self.size = max([*ids.values(), *(token["id"] for token in added)]) + 1
        self.content = [b""] * self.size
        for token, i in ids.items():
            self.content[i] = bytes(map(value.__getitem__, token))
        self.added = {token["content"]: token["id"] for token in added}
        for token, i in self.added.items():
            self.content[i] = token.encode()
        self.of_byte = [ids[c] for c, _ in sorted(value.items(), key=lambda x: x[1])]
        # A pair of neighbours, as one number, has its place in the list of merges as rank.
        self.rank, self.merged = {}, []
        for merge in given["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank[ids[left] * self.size + ids[right]] = len(self.merged)
            self.merged.append(ids[left + right])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORD.format(letter=r"\p{L}", digit=r"\p{N}", symbol=r"[^\s\p{L}\p{N}]")).findall
        self.newer = re.compile(f"[{NEWER}]").search
        self.exact_words = regex.compile(WORD.format(
            letter=rf"(?:(?![{NEWER}])\p{{L}})", digit=rf"(?:(?![{NEWER}])\p{{N}})", symbol=rf"(?:[{NEWER}]|[^\s\p{{L}}\p{{N}}])")).findall
        # Ids of words met lately and before that, and the bytes that the first take.
        self.known: dict[str, tuple[int, ...]] = {}
        self.before: dict[str, tuple[int, ...]] = {}
        self.held = 0

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word: merge the pair of least rank, leftmost first, while any pair has a rank."""
        parts = [self.of_byte[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._encode_long(parts)
        size, rank = self.size, self.rank.get
        ranks = [rank(a * size + b, NO_RANK) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) != NO_RANK:
            at = ranks.index(least)
            parts[at] = self.merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] * size + parts[at], NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(parts[at] * size + parts[at + 1], NO_RANK)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts):
                pair = parts[at] * self.size + parts[after[at]]
                if (found := self.rank.get(pair)) is not None:
                    heapq.heappush(heap, (found, at, pair))

        for at in range(len(parts)):
            offer(at)
        while heap:
            least, at, pair = heapq.heappop(heap)
            # A part that went is -1, so an outdated entry no longer fits its pair.
            if parts[at] < 0 or after[at] >= len(parts) or parts[at] * self.size + parts[after[at]] != pair:
                continue
            gone = after[at]
            parts[at], parts[gone], after[at] = self.merged[least], -1, after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part >= 0]

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; added tokens written out in it count as those tokens."""
        ids: list[int] = []
        known = self.known
        for piece in self.special.split(text) if self.special else [text]:
            if piece in self.added:
                ids.append(self.added[piece])
                continue
            for word in (self.exact_words if self.newer(piece) else self.words)(piece):
                found = known.get(word)
                if found is None:
                    found = self._remember(word)
                    known = self.known
                ids += found
        return ids

    def _remember(self, word: str) -> tuple[int, ...]:
        """Ids of a word not met lately; frequent words outlast the others."""
        found = self.before.get(word) or tuple(self.encode_word(word.encode()))
        if len(word) <= SHORT_WORD:
            if self.held >= REMEMBERED_BYTES:
                self.known, self.before, self.held = {}, self.known, 0
            self.known[word] = found
            # A string, a tuple and their place in the table take about 200 bytes beside their content.
            self.held += 200 + len(word) + 8 * len(found)
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _with_codec(documents: DataFrame, vocabulary: str, row: Callable[[Codec, str], tuple], schema: pa.Schema) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> Callable[[int, str | None], tuple]:
        codec = Codec(shared.value)
        return lambda doc_id, text: (doc_id, *row(codec, text or ""))

    return map_rows(documents.select("doc_id", "text"), start, schema)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every text; NULL and empty texts have no tokens.

    Rows with repeated ids or texts are encoded each; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def row(codec: Codec, text: str) -> tuple:
        ids = codec.encode(text)
        return len(ids), ids

    return _with_codec(documents, vocabulary, row, schema)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and digest both."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def row(codec: Codec, text: str) -> tuple:
        if not hasattr(codec, "written"):
            codec.written = [str(i) for i in range(codec.size)]
        ids = codec.encode(text)
        written = ",".join(map(codec.written.__getitem__, ids))
        return len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return _with_codec(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary(tokenizers), row, schema)
