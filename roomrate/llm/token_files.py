"""Token ids of documents in ORC files.

The files hold the documents in ascending order of doc_id, one list of ids each, which ORC
stores run-length encoded. Stripes can be read in parallel, and row indexes and Bloom
filters on doc_id let a reader skip what it doesn't look for.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomrate.llm.tables import read_table, saved, slices
from roomrate.llm.word_pieces import byte_symbols
from roomrate.session import work_path

#: The files' settings. A small stride makes row groups that fit a look-up of single documents.
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(64 << 20), "compression": "zstd"}


#: Characters of text whose ids a process remembers before it starts anew.
REMEMBERED_CHARACTERS = 20_000_000


#: Characters that all versions of Unicode class alike.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Texts whose words can be told apart without the tokenizer.
PLAIN = re.compile(f"[\t-\r -~{LATIN}]*")
#: The words of a byte-level tokenizer: each is encoded on its own.
WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\\s{LATIN}0-9]+|\\s+(?!\\S)|\\s+")


class RememberingEncoder:
    """Encodes texts as the tokenizer file does, but each repeated piece of text only once.

    Byte-level tokenizers never join a blank before a visible character to what stands before it, so
    texts are cut there, and the pieces' ids put together are those of the whole text. They are not cut before
    special tokens, because blanks before them do belong together. Words of new pieces in Latin letters go straight
    to the tokenizer's model; finding words costs the tokenizer more than encoding them.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        rules = spec["pre_tokenizer"]
        special = [t["content"] for t in spec["added_tokens"]]
        if spec["normalizer"] or rules["type"] != "ByteLevel" or not rules["use_regex"] or rules["add_prefix_space"]:
            raise ValueError("not a plain byte-level tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that hold blanks or depend on the text around them are not supported")
        self.find_special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))
        # Bytes that begin white space or a special token; some visible characters begin with them too.
        self.uncut = np.zeros(256, bool)
        self.uncut[[*b"\t\n\v\f\r \xc2\xe1\xe2\xe3", *(t.encode()[0] for t in special)]] = True
        # Bytes before which a letter ends a word, unless a special token holds them.
        self.letter = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
        self.ends_word = ~self.letter & (np.arange(256) < 128)
        self.ends_word[[*"".join(special).encode()]] = False
        self.known: dict[bytes, bytes] = {}
        self.characters = 0

    def _encode_piece(self, piece: str) -> bytes:
        if self.find_special(piece) or not PLAIN.fullmatch(piece):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        elif piece.isascii() and piece.removeprefix(" ").isalpha():  # one word, as most are
            ids = [t.id for t in self.model.tokenize(piece.replace(" ", self.symbols[32]))]
        else:
            words = (w.encode().decode("latin-1").translate(self.symbols) for w in WORDS.findall(piece))
            ids = [t.id for w in words for t in self.model.tokenize(w)]
        return array("i", ids).tobytes()

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in order, and the number of pieces before each text and after the last."""
        texts = texts.fill_null("").cast(pa.large_binary())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        first = np.zeros(len(raw) + 1, bool)
        first[:-2] = (raw[:-1] == 32) & ~self.uncut[raw[1:]]
        first[ends - 1] = False  # a blank at the end of a text
        first[1:-1] |= self.letter[raw[:-1]] & self.ends_word[raw[1:]]
        first[ends] = True
        cuts = np.flatnonzero(first)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
        return pieces, np.searchsorted(cuts, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        ids, ends = self.encode_column(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in itertools.pairwise(ends)]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text and after the last."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {}, 0
        pieces, ends = self._cut(texts)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        found = list(map(self.known.get, distinct))
        for k, ids in enumerate(found):
            if ids is None:
                found[k] = self.known[distinct[k]] = self._encode_piece(distinct[k].decode())
                self.characters += len(distinct[k])
        sizes = np.array([len(x) // 4 for x in found], np.int64)[pieces.indices.to_numpy()]
        ids = pa.array(found, pa.large_binary()).take(pieces.indices).buffers()[2]
        return np.frombuffer(ids or b"", "<i4"), np.append(0, np.cumsum(sizes))[ends]


@functools.cache
def _encoder(definition: str) -> RememberingEncoder:
    return RememberingEncoder(definition)


def _encode(definition: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = _encoder(definition).encode_column, TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, ends = encode(batch.column(1))
            ids, offsets = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(batch), part, np.int32)), pa.array(place + offsets[:-1]),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                ["doc_id", "part", "place", "ids"])
            place += int(offsets[-1])
    return run


def write_tokens(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every whole text, add end_id, and write doc_id, part, place and ids.

    part numbers the files in order, and place is the number of ids that the file holds
    before the document. A null text is empty. Rows that repeat a doc_id stay, next to each
    other; a null doc_id comes first.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    tokens = ordered.sortWithinPartitions("doc_id").mapInArrow(
        _encode(definition, end_id),
        f"doc_id {dict(docs.dtypes)['doc_id']}, part int, place long, ids array<int>")
    tokens.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """The table that write_tokens wrote, or the rows of some documents."""
    tokens = spark.read.orc(path)
    return tokens if doc_ids is None else tokens.filter(F.col("doc_id").isin(doc_ids))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = [x.values.to_numpy().astype("<u4") for x in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([len(x) for x in ids], pa.int64()),
             pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
            ["doc_id", "part", "place", "n_tokens", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """Per document its doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    rows = saved(tokens.select("doc_id", "part", "place", "ids").mapInArrow(
        _digest, f"doc_id {dict(tokens.dtypes)['doc_id']}, part int, place long, n_tokens long, ids_crc32 long"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    first = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return rows.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def definition_of(tokenizers: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' tokens to the work folder, and index them from the files."""
    path = work_path(spark, "llm", "tokens-" + uuid.uuid4().hex)
    write_tokens(read_table(spark, root, "documents"), definition_of(), 2, path)
    return token_index(read_tokens(spark, path))
