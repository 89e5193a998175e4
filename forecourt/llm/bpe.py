"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

Each task splits its texts into words and keeps a table of the distinct
words it has met with their token ids, so a word is encoded once and its ids
are joined back at every position it stands. Decoding joins each id with its
piece of text. The table lives in the task: joining every word occurrence
with one table for the whole corpus would shuffle several times the text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.text import pieces
from forecourt.sources.tables import read_table

#: The word pattern of byte-level BPE.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Distinct words a task remembers before it starts a new table.
_TABLE = 250_000


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, as a byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Encoder:
    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}
        self.added = {word: np.array([i], "<u4").tobytes() for word, i in added.items()}
        longest = sorted(map(regex.escape, added), key=len, reverse=True)
        self.apart = regex.compile(f"({'|'.join(longest)})") if added else None
        self.words = regex.compile(_WORDS)
        self.table: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        if self.apart is None or not any(a in text for a in self.added):
            return self.words.findall(text)
        return [w for part in self.apart.split(text) for w in ([part] if part in self.added else self.words.findall(part))]

    def ids(self, texts: list[str]) -> list[bytes]:
        split = [self._split(t) for t in texts]
        new = list(set().union(*split).difference(self.table)) if split else []
        if len(self.table) + len(new) > _TABLE:
            self.table = {}
            new = list(set().union(*split))
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.table[word] = np.array(encoding.ids, "<u4").tobytes()
        return [b"".join(map(self.table.__getitem__, words)) for words in split]


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every whole text; null texts are empty.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``). ``vocabulary`` is the JSON of a
    byte-level BPE tokenizer file; no special tokens are added, and those
    written out in a text are encoded as such.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _Encoder(vocabulary)
        for batch in pieces(batches, "text", 1 << 20):
            ids = encoder.ids([t or "" for t in batch.column("text").to_pylist()])
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``text``: the pieces its ids stand for, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = json.loads(vocabulary)
        as_byte = _byte_characters()
        piece = {i: bytes(as_byte[c] for c in token) for token, i in content["model"]["vocab"].items() if set(token) <= as_byte.keys()}
        piece |= {t["id"]: t["content"].encode() for t in content.get("added_tokens", [])}
        for batch in pieces(batches, "ids", 1 << 20):
            texts = [
                b"".join(map(piece.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())).decode("utf-8", "replace") if ids.is_valid else None
                for ids in batch.column("ids")
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    vocabulary = read_vocabulary()
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
