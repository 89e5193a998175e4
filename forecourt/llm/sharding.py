"""Deal documents into training shards in a reproducible random order.

Documents get global row numbers in the order of their keys. A Feistel
network, walked in cycles until it lands among the row numbers, permutes
them; place p in the new order is slot ``p // shards`` of shard
``p % shards``. Shard sizes differ by one row at most, and where a row goes
(or which row a slot holds) can be computed from its number, the row count
and the seed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.text import mixed
from forecourt.sources.tables import read_table

#: Row numbers are counted in so many slices of the key space, each in order.
_SLICES = 4096


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the numbers below ``size``."""

    size: int
    seed: int = 0
    rounds: int = 6

    @property
    def _half(self) -> int:
        return max(1, (max(self.size - 1, 1).bit_length() + 1) // 2)

    def _walk(self, numbers: np.ndarray, keys: list[int], inverse: bool) -> np.ndarray:
        half = np.uint64(self._half)
        mask = (np.uint64(1) << half) - np.uint64(1)
        out = np.asarray(numbers).astype(np.uint64)
        walking = np.arange(len(out))
        while len(walking):
            left, right = out[walking] >> half, out[walking] & mask
            for key in keys:
                if inverse:
                    left, right = right ^ (mixed(left + np.uint64(key)) & mask), left
                else:
                    left, right = right, left ^ (mixed(right + np.uint64(key)) & mask)
            out[walking] = (left << half) | right
            walking = walking[out[walking] >= self.size]
        return out.astype(np.int64)

    def _keys(self) -> list[int]:
        return [int(k) for k in mixed(np.arange(1, self.rounds + 1, dtype=np.uint64) + np.uint64(self.seed << 8))]

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(rows, self._keys(), inverse=False)

    def row(self, places: np.ndarray) -> np.ndarray:
        """The row number at each place."""
        return self._walk(places, self._keys()[::-1], inverse=True)


def numbered(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Add ``row``: 0, 1, 2 ... in the order of the keys' hashes, then the keys; also the row count.

    Only a count for each of ``_SLICES`` hash ranges reaches the driver. Rows
    equal in all keys are interchangeable.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(_SLICES)).cast("int"))
    counts = np.zeros(_SLICES, dtype=np.int64)
    for r in sliced.groupBy("slice").count().collect():
        counts[r["slice"]] = r["count"]
    before = F.array(*[F.lit(int(n)) for n in np.cumsum(counts) - counts])
    order = Window.partitionBy("slice").orderBy(*keys)
    return sliced.withColumn("row", F.get(before, F.col("slice")) + F.row_number().over(order) - 1).drop("slice"), int(counts.sum())


def shuffled_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the text's UTF-8 bytes plus 16 for its record head. Null
    texts count as empty. Rows without a ``doc_id``, and repeated ones, are
    documents of their own. Fewer documents than shards leave shards empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows, count = numbered(rows, ["doc_id", "text_crc32", "size"])
    permutation = Permutation(count, seed)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permutation.place(numbers.to_numpy()))

    return rows.withColumn("place", place("row")).select(
        "doc_id", "size", "text_crc32",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    dealt = shuffled_shards(read_table(spark, tables_dir, "documents"), shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
