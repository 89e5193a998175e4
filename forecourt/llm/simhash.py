"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint has a bit set where more than half of its
word shingles' hashes have it. Fingerprints that differ in few bits link
their documents, directly or through others, into groups.

Only distinct fingerprints are searched. Cut into ``radius + 2`` blocks, two
fingerprints within the radius agree on at least two whole blocks, so every
pair of blocks deals the fingerprints into small shards and no link is lost.
Each shard is a BK-tree: children are keyed by their Hamming distance to the
parent, and a search follows only edges within the radius of its own
distance. A shard beyond ``SHARD`` fingerprints (a large group of near
copies) is cut into pieces, and every two pieces are searched in a task of
their own, so that no task holds more than two pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.llm.text import whole_groups
from forecourt.operators.components import connected_components
from forecourt.sources.tables import read_table

#: Fingerprints in one piece of a shard.
SHARD = 2048
_SEED = 42
_KEYS = ["blocks", "value", "piece", "other"]


def _fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i : i + 4096].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; null and empty texts have fingerprint 0.

    The fingerprint is a BIGINT with the 64 bits. Words lie between ASCII
    white space, A-Z in lower case; a text of fewer than ``width`` words is
    one shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((_fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


class Forest:
    """BK-trees over distinct 64-bit values, one for each group, built level by level."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        left = np.argsort(groups, kind="stable")
        keys = groups[left]
        edges, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(left):
            first = np.r_[True, keys[1:] != keys[:-1]]
            heads, run = left[first], np.cumsum(first) - 1
            if len(nodes) == 1:
                self.root = np.empty(len(values), np.int64)
                self.root[left] = heads[run]
                nodes.append(np.zeros(0, np.int64))
            else:
                edges.append(keys[first])
                nodes.append(heads)
            parents, left = heads[run[~first]], left[~first]
            keys = parents * 65 + np.bitwise_count(values[left] ^ values[parents])
            order = np.argsort(keys, kind="stable")
            left, keys = left[order], keys[order]
        edge, node = np.concatenate(edges), np.concatenate(nodes)
        order = np.argsort(edge)
        #: Edges are numbered 65 * parent + distance, in order.
        self.edges, self.children = edge[order], node[order]

    def links(self, radius: int, block: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of values in one tree that differ in ``radius`` bits or fewer."""
        for i in range(0, len(self.values), block):
            query = np.arange(i, min(i + block, len(self.values)))
            node = self.root[query]
            while len(query):
                far = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = (far <= radius) & (query < node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), side="right")
                fan = high - low
                at = np.repeat(low - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
                query, node = np.repeat(query, fan), self.children[at]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked values the smallest label among them."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (up := label[label]).tobytes() != label.tobytes():
            label[:] = up


def _star_edges(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each shard, edges that join what its BK-tree links: one per value at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _KEYS):
            columns = [table.column(k).to_numpy() for k in _KEYS]
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            new = np.zeros(len(values), dtype=bool)
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            label = np.arange(len(values))
            for a, b in Forest(values, np.cumsum(new)).links(radius):
                _joined(label, a, b)
            linked = np.flatnonzero(label != np.arange(len(values)))
            signed = values.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], ["a", "b"])

    return run


def _blocks(value: Column, count: int) -> list[Column]:
    """``value``'s 64 bits in ``count`` blocks."""
    cuts = [64 * i // count for i in range(count + 1)]
    return [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """``(a, b)``: links within ``radius`` bits, enough of them to join every group.

    ``distinct`` has one row per ``fingerprint``.
    """
    blocks = _blocks(F.col("fingerprint"), radius + 2)
    shards = [
        F.struct(F.lit(i).alias("blocks"), (F.shiftleft(a, 32) + b).alias("value"))
        for i, (a, b) in enumerate(combinations(blocks, 2))
    ]
    dealt = distinct.select("fingerprint", F.inline(F.array(*shards)))
    large = dealt.groupBy("blocks", "value").count().where(F.col("count") > SHARD)
    parts = F.coalesce(F.ceil(F.col("count") / SHARD), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    return (
        dealt.join(large, ["blocks", "value"], "left")
        .select("fingerprint", "blocks", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
        .select("fingerprint", "blocks", "value", F.least("own", "with").alias("piece"), F.greatest("own", "with").alias("other"))
        .repartition(*_KEYS)
        .sortWithinPartitions(*_KEYS)
        .mapInArrow(_star_edges(radius), "a long, b long")
    )


def near_duplicates(documents: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links of
    ``radius`` bits or fewer, the document's own included. Rows without a
    ``doc_id`` take part and have none to give. An empty table gives none.
    """
    checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, width).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct.select("fingerprint"), radius))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
