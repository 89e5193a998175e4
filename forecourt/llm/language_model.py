"""Score texts by a bigram model with interpolated modified Kneser-Ney smoothing.

One pass counts every word pair of the training texts: tasks pre-aggregate
their pairs, a shuffle brings equal pairs together, and a second one adds up
each word's totals. Pairs are dealt by both words, so those of a very frequent
word lie in many shards. The merged counts are written as sorted arrays of
64-bit hashes, in shards, to a folder that all workers share. Scoring tasks
map these files into memory and look up their texts' pairs in sorted order,
so a task reads what it needs and holds no model of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import new_run_dir
from forecourt.llm.arrays import map_arrays, write_arrays
from forecourt.llm.text import SPACED, each_group, mixed, pieces, words
from forecourt.sources.tables import read_table

_START, _END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Word pairs a task gathers before it merges and passes them on.
_GATHER = 6_000_000
_RUNS = "kind string, shard int, arrays array<binary>, file string, counts array<long>"
#: Arrays of a shard's file, in order: pairs by hash; first words; second words.
_PAIRS = (("key", "<u8"), ("n", "<u4"))
_FIRST = (("key", "<u8"), ("tokens", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"))
_SECOND = (("key", "<u8"), ("tokens", "<u8"), ("kinds", "<u4"))
#: Arrays of a run that is still to be merged.
_MERGED = {"pairs": (("first", "<u8"), ("second", "<u8"), ("n", "<u4")), "first": _FIRST, "second": _SECOND}
#: The bits of a byte, each with a free one before it.
_SPREAD = np.array([sum((i >> b & 1) << 2 * b for b in range(8)) for i in range(256)], dtype=np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's predecessor, the token, and where each text's tokens begin; an end closes each text."""
    found = words(texts, SPACED)
    rows = np.arange(len(texts))
    bounds = found.bounds + np.arange(len(texts) + 1)
    token = np.empty(bounds[-1], dtype=np.uint64)
    token[np.arange(len(found.hashes)) + found.owner] = found.hashes
    token[found.bounds[1:] + rows] = _END
    before = np.r_[_START, token[:-1]] if len(token) else token
    before[bounds[:-1]] = _START
    return before, token, bounds


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A pair's hash. Its top bits come from both words in turn: shards are ranges of pairs, and 2 ** 2n of them cut a word's pairs in 2 ** n."""
    top = np.uint64(56)
    shard = _SPREAD[first >> top] << np.uint64(1) | _SPREAD[second >> top]
    return shard << np.uint64(48) | (mixed(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(16))


def _merged(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each first stood, and its summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[at], order[at], [np.add.reduceat(c[order].astype(np.int64), at) if len(at) else c for c in counts]


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins in sorted keys."""
    step = (1 << 16) // shards
    return np.r_[0, np.searchsorted(keys, np.array([i * step << 48 for i in range(1, shards)], dtype=np.uint64)), len(keys)]


def _row(kind: str, shard: int, arrays: list[np.ndarray] = (), file: str | None = None, counts: list[int] | None = None) -> dict:
    packed = [a.astype(dtype).tobytes() for a, (_, dtype) in zip(arrays, _MERGED[kind])]
    return {"kind": kind, "shard": int(shard), "arrays": packed, "file": file, "counts": counts}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int32(), pa.list_(pa.binary()), pa.string(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(("kind", "shard", "arrays", "file", "counts"), kinds))))


def _discounts(of: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1.0, float(x)) for x in of)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def _few(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == i).sum() for i in range(1, 5)], dtype=np.int64)


@dataclass
class BigramModel:
    """Where the model's files lie, and its totals."""

    folder: str
    pairs: list[str]
    first: list[str]
    second: list[str]
    #: Tokens, distinct tokens and distinct pairs in training; counts of counts of pairs and of predecessors.
    tokens: int
    vocabulary: int
    kinds: int
    pair_counts: np.ndarray
    kind_counts: np.ndarray
    #: How many tokens have 1, 2 and more different predecessors.
    kind_classes: np.ndarray
    _open: object = field(default=None, repr=False)

    def _find(self, files: list[str], layout: tuple[tuple[str, str], ...], keys: np.ndarray) -> dict[str, np.ndarray]:
        """Each key's values; 0 for those that aren't there. ``keys`` are sorted."""
        if self._open is None:
            self._open = lru_cache(maxsize=256)(map_arrays)
        out = {name: np.zeros(len(keys), kind) for name, kind in layout[1:]}
        cuts = _cuts(keys, len(files))
        for i in np.flatnonzero(np.diff(cuts)):
            part, own = self._open(self.folder, files[i], layout), keys[cuts[i] : cuts[i + 1]]
            if len(part["key"]):
                at = np.minimum(np.searchsorted(part["key"], own), len(part["key"]) - 1)
                hit = np.flatnonzero(part["key"][at] == own)
                for name, _ in layout[1:]:
                    out[name][cuts[i] + hit] = part[name][at[hit]]
        return out

    def _look_up(self, files: list[str], layout: tuple[tuple[str, str], ...], keys: np.ndarray) -> dict[str, np.ndarray]:
        distinct, inverse = np.unique(keys, return_inverse=True)
        return {name: values[inverse] for name, values in self._find(files, layout, distinct).items()}

    def probabilities(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after its predecessor, and how often training has it."""
        pair = self._look_up(self.pairs, _PAIRS, _pair(before, token))["n"].astype(np.int64)
        first = self._look_up(self.first, _FIRST, before)
        second = self._look_up(self.second, _SECOND, token)
        kinds, classes = second["kinds"].astype(np.int64), self.kind_classes
        less = _discounts(self.kind_counts)
        total = max(1, self.kinds)
        spare = (less[1:] @ classes) / total if self.kinds else 1.0
        lower = np.maximum(kinds - less[np.minimum(kinds, 3)], 0) / total + spare / (self.vocabulary + 1)
        less = _discounts(self.pair_counts)
        seen = first["tokens"] > 0
        total = np.where(seen, first["tokens"], 1)
        rest = (less[1] * first["once"] + less[2] * first["twice"] + less[3] * first["more"]) / total
        return np.maximum(pair - less[np.minimum(pair, 3)], 0) / total + np.where(seen, rest, 1.0) * lower, second["tokens"].astype(np.int64)


def _gathered(shards: int):
    """Count a task's word pairs: a run for every shard."""

    def merge(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        first, second, n = (np.concatenate(c) for c in zip(*held))
        keys, at, (n,) = _merged(_pair(first, second), n)
        cuts = _cuts(keys, shards)
        for i in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[i], cuts[i + 1])
            order = np.argsort(first[at[part]], kind="stable")  # equal first words together compress well
            own = at[part][order]
            yield _batch([_row("pairs", i, [first[own], second[own], n[part][order]])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in pieces(batches, "text"):
            before, token, _ = _tokens(batch.column("text"))
            held.append((before, token, np.ones(len(token), np.uint32)))
            size += len(token)
            if size >= _GATHER:
                yield from merge(held)
                held, size = [], 0
        if size:
            yield from merge(held)

    return run


def _joined(rows: list[dict], kind: str) -> list[np.ndarray]:
    """The arrays of all runs of a kind, one after another."""
    runs = [r["arrays"] for r in rows if r["kind"] == kind and r["file"] is None]
    return [np.frombuffer(b"".join(r[i] for r in runs), dtype) for i, (_, dtype) in enumerate(_MERGED[kind])]


def _by_pair(folder: str, shards: int):
    """Merge a shard of pairs and write it; pass on runs of its words' totals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "shard"):
            first, second, n = _joined(table.to_pylist(), "pairs")
            keys, at, (n,) = _merged(_pair(first, second), n)
            file = write_arrays(folder, [keys, n.astype("<u4")])
            rows = [_row("pairs", table.column("shard")[0].as_py(), file=file, counts=[len(keys), *_few(n).tolist()])]
            for kind, words, counts in (("first", first[at], (n, n == 1, n == 2, n > 2)), ("second", second[at], (n, np.ones(len(n), np.int64)))):
                words, _, sums = _merged(words, *counts)
                cuts = _cuts(words, shards)
                rows += [_row(kind, i, [a[cuts[i] : cuts[i + 1]] for a in (words, *sums)]) for i in np.flatnonzero(np.diff(cuts))]
            yield _batch(rows)

    return run


def _by_word(folder: str):
    """Merge a shard of words' totals and write it; files of pairs pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "shard"):
            found = table.to_pylist()
            rows = [r for r in found if r["file"] is not None]
            for kind, layout in (("first", _FIRST), ("second", _SECOND)):
                keys, *counts = _joined(found, kind)
                keys, _, sums = _merged(keys, *counts)
                file = write_arrays(folder, [keys, *(s.astype(dtype) for s, (_, dtype) in zip(sums, layout[1:]))])
                totals = []
                if kind == "second":
                    tokens, kinds = sums
                    classes = [int((kinds == 1).sum()), int((kinds == 2).sum()), int((kinds > 2).sum())]
                    totals = [int(tokens.sum()), len(keys), *_few(kinds).tolist(), *classes]
                rows.append(_row(kind, found[0]["shard"], file=file, counts=totals))
            yield _batch(rows)

    return run


def fit(documents: DataFrame, shards: int | None = None) -> BigramModel:
    """Count all ``text`` of the documents; null texts are empty.

    ``shards`` (a power of two up to 65,536) says into how many parts the
    counts are cut, each of which one task merges; by default it follows the
    number of documents.
    """
    texts = documents.select(F.col("text").cast("string"))
    shards = shards or 1 << min(16, max(4, (texts.count() // 4096).bit_length()))
    folder = new_run_dir(documents.sparkSession, "language-model")
    counted = texts.mapInArrow(_gathered(shards), _RUNS)
    for merge in (_by_pair(folder, shards), _by_word(folder)):
        counted = counted.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(merge, _RUNS)
    empty = write_arrays(folder, [np.zeros(0, np.uint64)])
    files = {kind: [empty] * shards for kind in _MERGED}
    totals, kinds = np.zeros(9, np.int64), np.zeros(5, np.int64)
    for r in counted.select("kind", "shard", "file", "counts").collect():
        files[r["kind"]][r["shard"]] = r["file"]
        if r["kind"] == "pairs":
            kinds += np.array(r["counts"])
        elif r["kind"] == "second":
            totals += np.array(r["counts"])
    return BigramModel(folder, *files.values(), int(totals[0]), int(totals[1]), int(kinds[0]), kinds[1:], totals[2:6], totals[6:])


def score(documents: DataFrame, model: BigramModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every whole text.

    Scores are log10 probabilities: ``score`` by the model, ``base_score`` by
    single word counts with 0.5 added to each. A text's tokens are its words
    and one end; ``n_known`` of them occur in training. Null texts are empty.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    base = model.tokens + 0.5 * (model.vocabulary + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            before, token, bounds = _tokens(batch.column("text"))
            chance, count = model.probabilities(before, token)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in ((count > 0).astype(np.int64), np.log10((count + 0.5) / base), np.log10(chance))]
            columns = [batch.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability by a model of four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit(documents.where(~held_out))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
