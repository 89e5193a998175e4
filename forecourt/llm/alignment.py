"""Align the tokens of two tokenizers over the same text.

Both tokenizers' tokens end at certain bytes. Two dictionaries lead from these
ends to the tokens; the ends that both have, in order, slice the two id lists
into groups, and within a group every pair of tokens that overlap is linked.

Neither tokenizer has a token that goes on past a word into the space after it,
so a text is cut there and each distinct piece is aligned once per task. New
pieces are encoded many at a time, as one text. How often the whole corpus links
each pair of ids is counted first; these counts lie in sorted arrays that all
workers map into memory.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.config import new_run_dir
from forecourt.llm.arrays import map_arrays, write_arrays
from forecourt.llm.bpe import _byte_characters, read_vocabulary
from forecourt.llm.text import each_group, pieces
from forecourt.sources.tables import read_table

_SPACE = "▁"
#: Where a text may be cut: a space after anything but white space, with text after it.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Distinct pieces, and their characters, that a task remembers before it starts anew.
_PIECES, _CHARACTERS = 600_000, 12_000_000
#: New pieces that are encoded as one text.
_TOGETHER = 200
_PAIRS = (("key", "<u8"), ("n", "<u8"), ("most", "u1"))
_SHARDS = 64


def read_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level BPE vocabulary (JSON) and a SentencePiece model that adds a leading space."""

    byte_level: str
    pieces: bytes


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both sides end together: how many tokens each has had by then."""
    a_at = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (a_at, b_at))


class Aligner:
    """Aligned pieces of text. ``numbers`` holds per piece: whether its tokens give its bytes back, tokens on both sides, groups and links."""

    def __init__(self, tokenizers: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(tokenizers.byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=tokenizers.pieces)
        as_byte = _byte_characters()
        vocabulary = json.loads(tokenizers.byte_level)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(as_byte.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        #: Ids as text, with what may follow them.
        self.a_names = np.array([f"{i}{end}" for end in ",|" for i in range(len(self.a_bytes))], dtype=object)
        self.b_names = np.array([f"{i}{end}" for end in ",;\n" for i in range(len(self.b_bytes))], dtype=object)
        self.apart = not any(_SPACE in p.lstrip(_SPACE) for p in names)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        self.links = np.zeros(0, np.uint64)
        self.numbers = np.zeros((0, 5), np.int64)

    @property
    def full(self) -> bool:
        return len(self.known) > _PIECES or self.characters > _CHARACTERS

    def places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts by their place in the tables, and where each text's begin. An empty text has none."""
        cut = [(_CUT.split(t) if self.apart else [t]) if t else [] for t in texts]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        if new:
            self._add(new)
        bounds = np.cumsum([0, *map(len, cut)])
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, bounds[-1]), bounds

    def _add(self, new: list[str]) -> None:
        # A piece with white space at its end can't have another one after it.
        joined = [p for p in new if not p[-1].isspace()] if self.apart else []
        alone = [[p] for p in new if p[-1].isspace() or not self.apart]
        found = self._tokens([joined[i : i + _TOGETHER] for i in range(0, len(joined), _TOGETHER)])
        # If bytes are lost, each piece of that text is looked at on its own.
        found = [x for x in found if x[3]] + self._tokens(alone + [[p] for x in found if not x[3] for p in x[0]])
        whole = [x for x in found if x[3]]
        new = [p for x in whole for p in x[0]]
        n = len(new)
        new += [p for x in found if not x[3] for p in x[0]]  # these come last, without tokens
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.characters += sum(map(len, new))
        numbers = np.zeros((len(new), 5), np.int64)
        if n:
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, new[:n])), np.int64, n) + 1)
            numbers[:n, 0] = 1
            a_ids, b_ids = (np.fromiter(chain.from_iterable(x[side] for x in whole), np.int64) for side in (1, 2))
            numbers[:n, 1:] = np.stack(self._align(a_ids, b_ids, ends), axis=1)
        self.groups += [""] * (len(new) - n)
        self.numbers = np.concatenate([self.numbers, numbers])

    def _tokens(self, parts: list[list[str]]) -> list[tuple[list[str], list[int], list[int], bool]]:
        """Each part, its pieces joined by spaces, with its ids on both sides and whether both give its bytes back."""
        texts = [" ".join(part) for part in parts]
        a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        b = self.b.encode(texts, num_threads=1)
        whole = [b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == f" {t}".encode() for t, x, y in zip(texts, a, b)]
        return list(zip(parts, a, b, whole))

    def _align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Align pieces laid end to end; keep their groups and links, and return how many tokens, groups and links each has."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        i, j = common_cuts(a_ends, b_ends)
        # Tokens of a slice overlap in a chain: one link for each stretch between two ends of either side.
        stretches = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # merges the two
        stretches = stretches[np.r_[True, stretches[1:] != stretches[:-1]]]
        links = b[np.searchsorted(b_ends, stretches)] << 32 | a[np.searchsorted(a_ends, stretches)]
        self.links = np.concatenate([self.links, links.astype(np.uint64)])
        # The slices as text: each token's place follows from its own number and the other side's tokens before it.
        out = np.empty(len(a) + len(b), dtype=object)
        at = np.arange(len(a))
        group = np.searchsorted(i, at, side="right")
        out[at + np.r_[0, j][group]] = self.a_names[a + len(self.a_bytes) * (at + 1 == i[group])]
        at = np.arange(len(b))
        group = np.searchsorted(j, at, side="right")
        last = (at + 1 == j[group]).astype(np.int64)
        last[np.searchsorted(b_ends, ends)] = 2
        out[at + i[group]] = self.b_names[b + len(self.b_bytes) * last]
        self.groups += "".join(out.tolist()).split("\n")[:-1]
        return [np.diff(np.searchsorted(x, ends, side="right"), prepend=0) for x in (a_ends, b_ends, a_ends[i - 1], stretches)]


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    """One for all tasks of a worker."""
    return Aligner(tokenizers)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _whole(aligner: Aligner, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts have tokens: both tokenizers must give all their bytes back."""
    return (_sums(1 - aligner.numbers[places, 0], bounds) == 0) & (np.diff(bounds) > 0)


@dataclass
class LinkCounts:
    """How often a corpus links each pair of ids, in files by the second id."""

    folder: str
    files: list[str]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether no other pair of its second id has a higher count, and the count, for each pair; 0 for those never counted."""
        opened = _opened(self.folder)
        n, most = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        shards = (keys >> np.uint64(32)) % np.uint64(_SHARDS)
        for shard in np.unique(shards):
            part, own = opened(self.files[int(shard)]), np.flatnonzero(shards == shard)
            if len(part["key"]):
                at = np.minimum(np.searchsorted(part["key"], keys[own]), len(part["key"]) - 1)
                hit = part["key"][at] == keys[own]
                n[own[hit]], most[own[hit]] = part["n"][at[hit]], part["most"][at[hit]]
        return most, n


@lru_cache(maxsize=2)
def _opened(folder: str):
    return lru_cache(maxsize=None)(lambda file: map_arrays(folder, file, _PAIRS))


def count_links(documents: DataFrame, tokenizers: Tokenizers) -> LinkCounts:
    """Count the links of every whole ``text``."""
    folder = new_run_dir(documents.sparkSession, "alignment")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = _aligner(tokenizers), np.zeros(0, np.int64)

        def links() -> pa.RecordBatch:
            n = np.repeat(np.pad(times, (0, len(aligner.groups) - len(times))), aligner.numbers[:, 4])
            order = np.flatnonzero(n)
            order = order[np.argsort(aligner.links[order])]
            keys, n = aligner.links[order], n[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(n, first) if len(n) else n)], ["key", "n"])

        for batch in pieces(batches, "text", 1 << 20):
            places, bounds = aligner.places(batch.column("text").to_pylist())
            used = places[np.repeat(_whole(aligner, places, bounds), np.diff(bounds))]
            times = np.pad(times, (0, len(aligner.groups) - len(times))) + np.bincount(used, minlength=len(aligner.groups))
            if aligner.full:
                yield links()
                aligner.clear()
                times = np.zeros(0, np.int64)
        yield links()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "shard"):
            keys, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
            second = keys >> np.uint64(32)
            first = np.flatnonzero(np.r_[True, second[1:] != second[:-1]])
            most = np.repeat(np.maximum.reduceat(n, first), np.diff(np.r_[first, len(n)]))
            file = write_arrays(folder, [keys, n.astype(np.uint64), (n == most).astype(np.uint8)])
            yield pa.RecordBatch.from_arrays([table.column("shard").combine_chunks()[:1], pa.array([file])], ["shard", "file"])

    texts = documents.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    shard = (F.shiftright("key", 32) % _SHARDS).cast("int")
    by_shard = counts.withColumn("shard", shard).repartition(_SHARDS, "shard").sortWithinPartitions("shard", "key")
    files = [write_arrays(folder, [np.zeros(0, np.uint64)])] * _SHARDS
    for r in by_shard.mapInArrow(write, "shard int, file string").collect():
        files[r["shard"]] = r["file"]
    return LinkCounts(folder, files)


def align_documents(documents: DataFrame, tokenizers: Tokenizers, counts: LinkCounts) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of every whole text.

    Each text is encoded with a space before it. ``groups`` lists the ids of
    both sides as ``a1,a2|b1;a3|b2,b3``. ``n_best`` links are those that
    ``counts`` has most often for their second id, ties included, and
    ``count_sum`` adds up the counts of all links. Null and empty texts, and
    texts that either tokenizer doesn't give back byte for byte, have no
    tokens: zeros and an empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, found = _aligner(tokenizers), np.zeros((0, 2), np.int64)
        for batch in pieces(batches, "text", 1 << 20):
            places, bounds = aligner.places(batch.column("text").to_pylist())
            ends = np.cumsum(np.r_[0, aligner.numbers[:, 4]])[len(found) :]
            if len(ends) > 1:
                most, n = counts.find(aligner.links[ends[0] :])
                found = np.concatenate([found, _sums(np.stack([most, n], axis=1), ends - ends[0])])
            whole = _whole(aligner, places, bounds)
            numbers = _sums(np.concatenate([aligner.numbers[places, 1:], found[places]], axis=1), bounds) * whole[:, None]
            groups = [";".join([aligner.groups[p] for p in places[a:b].tolist()]) if ok else "" for ok, a, b in zip(whole, bounds, bounds[1:])]
            columns = [batch.column("doc_id"), *map(pa.array, numbers.T), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_NUMBERS, "groups"])
            if aligner.full:
                aligner.clear()
                found = np.zeros((0, 2), np.int64)

    rows = documents.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{n} long' for n in _NUMBERS)}, groups string")


_NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document match, with a digest of the groups."""
    documents = read_table(spark, tables_dir, "documents")
    tokenizers = Tokenizers(read_vocabulary(), read_piece_model())
    found = align_documents(documents, tokenizers, count_links(documents, tokenizers))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select("doc_id", *_NUMBERS, digest.alias("groups_sha256"))
