"""Byte-pair encoding of words, and decoding.

A word starts as a doubly linked list of symbols, one per byte. A priority queue holds
the merges that its neighbouring symbols allow, best rank first, then leftmost. Each merge
joins two neighbours and offers the new symbol's merges; entries whose symbols have
changed meanwhile are skipped. Words repeat, so each process remembers the latest ones.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from roomrate.llm.tables import read_table, slices

#: Words whose pieces a process remembers before it starts anew.
REMEMBERED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordPieces:
    """Encoder and decoder for a tokenizer file (JSON) with byte-level BPE and word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                      for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = [self.symbols[b] for b in word.encode()]
        text[-1] += self.end
        piece = [self.ids[s] for s in text]
        n = len(piece)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n and (found := self.ranks.get((piece[left], piece[right]))):
                heapq.heappush(queue, (found[0], left, piece[left], piece[right], found[1]))

        for k in range(n - 1):
            offer(k, k + 1)
        while queue:
            _, left, a, b, joined = heapq.heappop(queue)
            right = after[left]
            if piece[left] != a or right >= n or piece[right] != b:
                continue
            piece[left], piece[right] = joined, -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in piece if p >= 0]

    def _look_up(self, word: str) -> tuple[bytes, str]:
        if not (found := self.known.get(word)):
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            ids = self.merge(word)
            found = self.known[word] = np.array(ids, "<u4").tobytes(), self.decode(ids)
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the decoded text.

        The strings of special tokens become these tokens wherever they stand.
        """
        parts = []
        for k, part in enumerate(self.split_special(text)):
            if k % 2:
                parts.append((np.array([self.special[part]], "<u4").tobytes(), part))
            elif part:
                parts += map(self._look_up, self.words(self.normalize(part)))
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts])

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, with blanks between them."""
        return " ".join([self.strings[i] for i in ids])


@functools.cache
def _pieces(definition: str) -> WordPieces:
    return WordPieces(definition)


def _encode(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition)
        for batch in slices(batches, 100):
            both = [pieces.encode(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for ids, _ in both], pa.int64()),
                 pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in both], pa.string()),
                 pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in both], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _tokenize(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(definition)
        for batch in slices(batches, 100):
            ids = [np.frombuffer(pieces.encode(x or "")[0], "<i4") for x in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["doc_id", "ids"])
    return run


def definition_of(tokenizers: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of docs: doc_id and ids, the tokens of its whole text; a null text has none."""
    return docs.select("doc_id", "text").mapInArrow(
        _tokenize(definition), f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of docs: doc_id, n_tokens, and the SHA-256 of its ids and of the decoded text."""
    return docs.select("doc_id", "text").mapInArrow(
        _encode(definition), f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, "
        "decoded_sha256 string")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    return encoding_digests(read_table(spark, root, "documents"), definition_of())
