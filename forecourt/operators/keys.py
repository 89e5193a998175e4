"""Surrogate keys: dense, in natural-key order, above every stored key.

A global ``row_number() OVER (ORDER BY key)`` would send every member through
one task. Instead the members are range-partitioned on the natural key and
sorted within each partition; each row's position inside its partition comes
from ``monotonically_increasing_id`` and each partition's offset from the row
counts of the partitions before it. The tagged rows are checkpointed first,
because range bounds are sampled and could move between evaluations. The only
thing collected is one count per partition.

The members are materialised once first, so the (possibly expensive) plan
that finds them runs once.

The result equals ``start - 1 + row_number() OVER (ORDER BY natural_key)``
however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def next_key(dim: DataFrame, key: str) -> int:
    """Greatest stored key plus one; 1 for an empty or missing dimension."""
    row = dim.agg(F.max(key).alias("m")).first()
    return ((row["m"] if row and row["m"] is not None else 0) or 0) + 1


def assign_dense_keys(
    members: DataFrame,
    order_by: str | Column | list[str | Column],
    start: int,
    key_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = start, start+1, ... in ascending ``order_by`` order.

    ``order_by`` holds column names (ascending, NULL first) or sort
    expressions. ``members`` must be distinct on the ordering (ties would be
    keyed in an arbitrary order).
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    items = order_by if isinstance(order_by, list) else [order_by]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in items]
    members = members.checkpoint(eager=True)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    counts = {r["__pid"]: r["n"] for r in tagged.groupBy("__pid").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return tagged.drop("__pid", "__pos").withColumn(key_name, F.lit(None).cast("long"))
    offsets = []
    acc = 0
    for pid in range(max(counts) + 1):
        offsets.append(acc)
        acc += counts.get(pid, 0)
    offset: Column = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("__pid") + 1)
    local = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), _ID_BITS)
    keyed = tagged.withColumn(key_name, (F.lit(start) + offset + local).cast("long"))
    return keyed.drop("__pid", "__pos")
