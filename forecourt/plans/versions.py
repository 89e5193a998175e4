"""What changed between two published versions of the gold star.

The earlier version lies beside the stored one, as ``gold_prev_dim_*`` and
``gold_prev_fact_sales``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schema import DATE, DIMENSIONS, FACT_COLUMNS, FACT_KEYS
from forecourt.sources.tables import read_gold_dimension, read_gold_fact, read_table


def changed_keys(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Members of ``earlier`` (by dimension name) that ``later`` no longer holds under their key.

    ``new_keys`` are the keys their natural key has now, none if it is gone.
    """

    def members(dims: dict[str, DataFrame]) -> DataFrame:
        parts = [
            dims[s.name]
            .where(F.col(s.natural_key).isNotNull())
            .select(F.lit(s.name).alias("dimension"), F.col(s.natural_key).alias("natural_key"), F.col(s.surrogate_key).alias("old_key"))
            for s in DIMENSIONS
        ]
        return reduce(DataFrame.unionByName, parts).distinct()

    now = members(later).groupBy("dimension", "natural_key").agg(F.array_sort(F.collect_set("old_key")).alias("new_keys"))
    keys = F.coalesce("new_keys", F.array().cast("array<bigint>"))
    return (
        members(earlier)
        .join(now, ["dimension", "natural_key"], "left")
        .select("dimension", "natural_key", "old_key", keys.alias("new_keys"))
        .where(~F.array_contains("new_keys", F.col("old_key")))
    )


def dimension_key_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members whose surrogate key changed since the earlier version; none in a healthy history."""
    earlier = {s.name: read_table(spark, tables_dir, f"gold_prev_dim_{s.name}") for s in DIMENSIONS}
    return changed_keys(earlier, {s.name: read_gold_dimension(spark, tables_dir, s.name) for s in DIMENSIONS})


def fact_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Fact rows inserted, replaced, kept and deleted per date key.

    Equal rows pair off first, then what is left with the same four keys. Both
    are differences of counts, so the versions are grouped, never joined.
    """
    sides = [
        df.select(*FACT_COLUMNS, F.lit(old).alias("old"), F.lit(1 - old).alias("new")) for df, old in ((earlier, 1), (later, 0))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy(*FACT_COLUMNS).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    paired = F.least("old", "new")
    grains = (
        rows.withColumn("kept", paired)
        .groupBy(*FACT_KEYS)
        .agg(F.sum("kept").alias("kept"), F.sum(F.col("old") - F.col("kept")).alias("old"), F.sum(F.col("new") - F.col("kept")).alias("new"))
        .withColumn("replaced", paired)
    )
    return grains.groupBy(DATE.surrogate_key).agg(
        F.sum(F.col("new") - F.col("replaced")).alias("inserted"),
        F.sum("replaced").alias("replaced"),
        F.sum("kept").alias("kept"),
        F.sum(F.col("old") - F.col("replaced")).alias("deleted"),
    )


def fact_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest load did to the stored fact, per date key."""
    return fact_changes(read_table(spark, tables_dir, "gold_prev_fact_sales"), read_gold_fact(spark, tables_dir))
