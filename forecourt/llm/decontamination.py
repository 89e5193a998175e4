"""Find benchmark passages in training documents by winnowing.

A window is ``span`` consecutive words of a benchmark item (the whole item
where it has fewer). Winnowing keeps, for each window, the smallest hash of
its ``gram``-word sequences. Equal windows keep equal hashes, so joining the
fingerprints of documents and benchmark finds every shared window; the join
also compares the words themselves, so no other is found. Overlapping
windows extend a hit to the whole shared passage.

Documents first drop windows whose fingerprint no benchmark item has, by a
bitmap of fixed size; few documents' words go through the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.text import ALPHANUMERIC, Words, mixed, pieces, words
from forecourt.sources.tables import read_table

#: Bits in the bitmap of benchmark fingerprints; more fingerprints only make it less selective.
_BITS = 24
_WINDOWS = "array<struct<start: long, length: int, fingerprint: long, words: string>>"


def _grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words."""
    out = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return mixed(out)


def _winnowed(found: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each window of ``length`` words inside one text."""
    gram = min(gram, length)
    least = _grams(found.hashes, gram)
    if length > gram:
        grams, least = least, least[: max(0, len(least) - (length - gram))].copy()
        for i in range(1, length - gram + 1):
            np.minimum(least, grams[i : i + len(least)], out=least)
    owner = found.owner
    starts = np.flatnonzero(owner[: len(least)] == owner[length - 1 :]) if len(least) else np.zeros(0, np.int64)
    return starts, least[starts]


def _window_rows(batch: pa.RecordBatch, lengths: list[int], gram: int, bitmap: np.ndarray | None, whole: int) -> pa.RecordBatch:
    """Each text's word count and windows; with ``whole``, short texts are one window."""
    found = words(batch.column(1), ALPHANUMERIC)
    at, size, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in lengths:
        starts, least = _winnowed(found, length, gram)
        if length < whole:
            keep = found.counts[found.owner[starts]] == length
        elif bitmap is not None:
            keep = bitmap[least >> np.uint64(64 - _BITS)]
        else:
            keep = slice(None)
        at.append(starts[keep])
        size.append(np.full(len(at[-1]), length))
        prints.append(least[keep])
    starts, sizes, least = np.concatenate(at), np.concatenate(size), np.concatenate(prints)
    order = np.argsort(starts, kind="stable")
    starts, sizes, least = starts[order], sizes[order], least[order]
    data = found.data.tobytes().lower() if len(starts) else b""
    text = [
        b" ".join(data[a:b] for a, b in zip(found.starts[i : i + n], found.ends[i : i + n])).decode()
        for i, n in zip(starts.tolist(), sizes.tolist())
    ]
    owner = found.owner[starts]
    windows = pa.StructArray.from_arrays(
        [pa.array(starts - found.bounds[owner], pa.int64()), pa.array(sizes, pa.int32()), pa.array(least.view(np.int64)), pa.array(text, pa.string())],
        ["start", "length", "fingerprint", "words"],
    )
    cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(found.counts.astype(np.int64)), pa.ListArray.from_arrays(cuts, windows)], ["id", "n_words", "windows"]
    )


def _windows(texts: DataFrame, lengths: list[int], gram: int, bitmap: np.ndarray | None = None, whole: int = 0) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.unpackbits(bitmap).view(bool)
        for batch in pieces(batches, "text"):
            yield _window_rows(batch, lengths, gram, known, whole)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, windows {_WINDOWS}")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """What of each document's words occurs in the benchmark, one row per document.

    Returns ``doc_id, n_words, n_hit`` (words inside shared windows),
    ``n_items`` and ``items`` (benchmark items with a shared window, sorted as
    strings). Words are ASCII letters and digits (A-Z in lower case) and
    everything beyond ASCII. Null, empty and wordless texts have no words and
    no hits; wordless items match nothing; items of one id count once. Each
    ``doc_id`` is taken to name one document.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string"))
    known = (
        _windows(items, list(range(1, span + 1)), gram, whole=span)
        .select("id", F.inline("windows"))
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("item_id"), "length", "fingerprint", "words")
        .distinct()
        .groupBy("length", "fingerprint", "words")
        .agg(F.collect_list("item_id").alias("items"))
    )
    bit = F.shiftrightunsigned("fingerprint", 64 - _BITS).cast("int").alias("bit")
    marks = known.select("length", bit).distinct().toPandas()
    bits = np.zeros(1 << _BITS, dtype=np.uint8)
    bits[marks["bit"].to_numpy(dtype=np.int64)] = 1
    lengths = sorted(int(n) for n in marks["length"].unique())

    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("string"))
    rows = _windows(texts, lengths, gram, np.packbits(bits)).select(
        F.col("id").alias("doc_id"), "n_words", F.inline_outer("windows")
    )
    hits = rows.join(known, ["length", "fingerprint", "words"], "left").select(
        "doc_id", "n_words", "items", F.when(F.col("items").isNotNull(), F.col("start")).alias("start"), (F.col("start") + F.col("length")).alias("end")
    )
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.when(F.col("start").isNotNull(), F.col("end"))).over(earlier), F.lit(0))
    fresh = F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0))
    return (
        hits.withColumn("fresh", F.when(F.col("start").isNotNull(), fresh))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.coalesce(F.sum("fresh"), F.lit(0)).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items")
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
