"""Find documents whose texts are equal but for white space.

A text's fingerprint is cut in two: its quotient picks a slot, and the slot
keeps the sorted remainders with their counts. Each partition builds such a
counting quotient filter of its own. Filters merge slot by slot without loss,
by merging sorted remainders and adding up counts, so a text that a third of
all documents share is one remainder from each partition. Only texts whose
fingerprint counts more than once are compared by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir, new_run_dir
from forecourt.llm.text import pieces, whole_groups
from forecourt.sources.tables import read_table

_SPACES = b" \t\n\v\f\r"
_FILTER = "slot int, remainders binary, counts binary"


def _filter_rows(fingerprints: np.ndarray, counts: np.ndarray, bits: int, repeated: bool = False) -> pa.RecordBatch:
    """A counting quotient filter of 2 ** ``bits`` slots: one row for each slot in use.

    With ``repeated``, remainders that count once are left out.
    """
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    counts = np.add.reduceat(counts[order], first)
    fingerprints = fingerprints[first]
    if repeated:
        fingerprints, counts = fingerprints[counts > 1], counts[counts > 1]
    slots = (fingerprints >> np.uint64(64 - bits)).astype(np.int32)
    remainders = fingerprints & np.uint64((1 << (64 - bits)) - 1)
    cuts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1], True]) if len(slots) else np.zeros(1, int)
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    columns = [pa.array(slots[cuts[:-1]]), *(pa.array([c[p].tobytes() for p in parts], pa.binary()) for c in (remainders, counts))]
    return pa.RecordBatch.from_arrays(columns, ["slot", "remainders", "counts"])


def repeated_fingerprints(marks: DataFrame) -> DataFrame:
    """``fingerprint`` of ``marks`` that more than one row has."""
    # About 4,096 remainders in a slot; beyond 2 ** 16 slots they hold more.
    bits = min(16, max(4, (marks.count() >> 12).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(0).to_numpy(zero_copy_only=False) for b in batches if b.num_rows]
        if held:
            found = np.concatenate(held).view(np.uint64)
            yield _filter_rows(found, np.ones(len(found), np.int64), bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["slot"]):
            parts = [np.frombuffer(r.as_buffer(), np.uint64) for r in table.column("remainders")]
            slots = np.repeat(table.column("slot").to_numpy().astype(np.uint64), [len(p) for p in parts])
            counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts")])
            yield _filter_rows((slots << np.uint64(64 - bits)) | np.concatenate(parts), counts, bits, repeated=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, remainders in zip(batch.column("slot").to_pylist(), batch.column("remainders")):
                found = np.frombuffer(remainders.as_buffer(), np.uint64) | np.uint64(slot << (64 - bits))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["fingerprint"])

    filters = marks.select("fingerprint").mapInArrow(build, _FILTER)
    return filters.repartition("slot").sortWithinPartitions("slot").mapInArrow(merge, _FILTER).mapInArrow(read, "fingerprint long")


def _read_texts(documents: DataFrame, bodies: bool) -> DataFrame:
    """``(doc_id, n_chars, fingerprint)`` of each text, and its digest or, with ``bodies``, its bytes without white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            stripped = [t.as_buffer().to_pybytes().translate(None, _SPACES) for t in texts.cast(pa.binary())]
            digests = [hashlib.sha256(t).digest() for t in stripped]
            fingerprints = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            columns = [batch.column("doc_id"), pc.utf8_length(texts).cast(pa.int64()), pa.array(fingerprints), pa.array(stripped if bodies else digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "fingerprint", "content"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, fingerprint long, content binary")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are equal if their bytes are, once ASCII white space is deleted;
    null texts are empty, and all empty texts are equal. Of each group the
    longest original text stays, then the smallest ``doc_id`` (null lowest).
    Rows that repeat the id and text of the one that stays are marked as kept
    too. ``text_sha256`` is the digest of the text without white space.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    folder = new_run_dir(spark, "exact-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # Read back from files, rows have a known size, by which Spark chooses between broadcast and shuffle.
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    marks = stored(_read_texts(documents, bodies=False), "marks")
    repeated = stored(repeated_fingerprints(marks), "repeated")
    groups = (
        _read_texts(documents, bodies=True)
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "content")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("first"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2("content", 256)).alias("content"), "group_size", F.col("first.doc_id").alias("keep_id"), F.lit(True).alias("shared"))
    )
    found = marks.join(stored(groups, "groups"), "content", "left")
    keep = F.when(F.col("shared"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("content")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and the document that stands for it."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
