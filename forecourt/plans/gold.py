"""Audits and reports over the stored gold star and the load log.

The fact table is the large side everywhere here. Dimensions are reduced to
one row per surrogate key (or per natural key) before they are joined, so a
join never multiplies fact rows, and adaptive execution broadcasts the
reduced side when its measured size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.dimensions import member_by_key
from forecourt.schema import BRANCH, DATE, DEALER, DIMENSIONS, FACT_COLUMNS, FACT_KEYS, MODEL, DimensionSpec
from forecourt.sources.tables import read_gold_dimension, read_gold_fact, read_watermarks


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {d.name: read_gold_dimension(spark, tables_dir, d.name) for d in DIMENSIONS}


def dimension_integrity(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One audit row for a dimension.

    Two groupings (by natural key, by surrogate key) each reduce to one row of
    partial counters; the rows are unioned and summed, so nothing is joined.
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    zero = F.lit(0).cast("long")
    by_id = dim.groupBy(nk).agg(F.count(F.lit(1)).alias("n"), F.min(sk).alias("lo"), F.max(sk).alias("hi"))
    id_part = by_id.agg(
        F.sum("n").alias("n_members"),
        F.sum(F.when(F.col(nk).isNull(), F.col("n")).otherwise(0)).alias("n_null_ids"),
        F.count_if(F.col(nk).isNotNull() & (F.col("n") >= 2)).alias("n_repeated_ids"),
        zero.alias("n_repeated_keys"),
        F.min("lo").alias("min_key"),
        F.max("hi").alias("max_key"),
    )
    key_part = (
        dim.groupBy(sk)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            zero.alias("n_members"),
            zero.alias("n_null_ids"),
            zero.alias("n_repeated_ids"),
            F.count_if(F.col(sk).isNotNull() & (F.col("n") >= 2)).alias("n_repeated_keys"),
            F.lit(None).cast("long").alias("min_key"),
            F.lit(None).cast("long").alias("max_key"),
        )
    )
    both = id_part.unionByName(key_part)
    return both.agg(
        F.lit(spec.name).alias("dimension"),
        F.coalesce(F.sum("n_members"), zero).cast("long").alias("n_members"),
        F.coalesce(F.sum("n_null_ids"), zero).cast("long").alias("n_null_ids"),
        F.sum("n_repeated_ids").cast("long").alias("n_repeated_ids"),
        F.sum("n_repeated_keys").cast("long").alias("n_repeated_keys"),
        F.min("min_key").alias("min_key"),
        F.max("max_key").alias("max_key"),
    )


def gold_dimension_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored dimension: members, NULL IDs, repeated IDs, repeated keys, key range."""
    dims = _dims(spark, tables_dir)
    out = None
    for spec in (BRANCH, DEALER, MODEL, DATE):
        part = dimension_integrity(dims[spec.name], spec)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension: fact rows with a NULL key, with a key no member has, and those keys.

    The fact is read once and counted per key before anything is joined.
    """
    fact, dims = read_gold_fact(spark, tables_dir), _dims(spark, tables_dir)
    keys = [F.struct(F.lit(s.name).alias("dimension"), F.col(s.surrogate_key).alias("key")) for s in DIMENSIONS]
    counts = fact.select(F.inline(F.array(*keys))).groupBy("dimension", "key").agg(F.count("*").alias("n"))
    members = [dims[s.name].select(F.lit(s.name).alias("dimension"), F.col(s.surrogate_key).alias("key")) for s in DIMENSIONS]
    known = reduce(DataFrame.unionByName, members).distinct().withColumn("known", F.lit(True))
    every = spark.createDataFrame([(s.name, None, 0) for s in DIMENSIONS], counts.schema)
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    return (
        counts.unionByName(every)
        .join(known, ["dimension", "key"], "left")
        .groupBy("dimension")
        .agg(
            F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
            F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("n_orphan"),
            F.count_if(orphan).alias("n_orphan_keys"),
        )
    )


def grain_repeats(facts: DataFrame, keys: list[str], row_columns: list[str]) -> DataFrame:
    """Groups of rows sharing all ``keys`` (NULL equal to NULL) held by two or more rows.

    Hardly any rows share their keys, so combining them before the shuffle
    would only fill the reading tasks' memory: they are dealt out by key as they are.
    """
    return (
        facts.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*row_columns)).alias("n_distinct_rows"),
            F.sum("Revenue").alias("revenue"),
        )
        .where(F.col("n_rows") >= 2)
    )


def gold_fact_grain_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows that share all four surrogate keys."""
    return grain_repeats(read_gold_fact(spark, tables_dir), FACT_KEYS, FACT_COLUMNS)


def fact_with_natural_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the natural IDs and attributes of the members its keys point at."""
    out = fact
    for spec in DIMENSIONS:
        cols = [spec.natural_key] + ([spec.attribute] if spec.attribute else [])
        members = member_by_key(dims[spec.name], spec, cols)
        out = out.join(members, spec.surrogate_key, "left")
    return out


def gold_fact_natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact with readable natural keys and names instead of surrogate keys."""
    joined = fact_with_natural_keys(read_gold_fact(spark, tables_dir), _dims(spark, tables_dir))
    return joined.select(
        "Branch_ID",
        "BranchName",
        "Dealer_ID",
        "DealerName",
        "Date_ID",
        "Model_ID",
        "model_category",
        "Revenue",
        "Units_Sold",
        "RevPerUnit",
    )


def _sums_by_member(spark: SparkSession, tables_dir: str, spec: DimensionSpec, columns: list[str], by: list[str]) -> DataFrame:
    """Facts, revenue and units by columns of one dimension: summed per key first, then joined."""
    key = spec.surrogate_key
    sums = read_gold_fact(spark, tables_dir).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_facts"), F.sum("Revenue").alias("revenue"), F.sum("Units_Sold").alias("units")
    )
    members = member_by_key(read_gold_dimension(spark, tables_dir, spec.name), spec, columns)
    totals = [F.sum(c).alias(c) for c in ("n_facts", "revenue", "units")]
    return sums.join(members, key, "left").groupBy(*by).agg(*totals)


def gold_revenue_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per branch member, from the fact joined to the branch dimension."""
    columns = ["Branch_ID", "BranchName"]
    return _sums_by_member(spark, tables_dir, BRANCH, columns, columns)


def gold_units_by_model_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per model category from the stored star."""
    sums = _sums_by_member(spark, tables_dir, MODEL, ["Model_ID", "model_category"], ["model_category"])
    return sums.select("model_category", "n_facts", "units", "revenue")


def watermark_history_of(log: DataFrame) -> DataFrame:
    """Per stage: runs, empty batches, repeated values, current mark, last run time.

    A non-NULL value repeats when an earlier non-NULL row of the stage has
    it, so repeats are the non-NULL rows minus the distinct non-NULL values.
    """
    return log.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("last_value").isNull()).alias("n_null"),
        (F.count("last_value") - F.count_distinct("last_value")).alias("n_repeats"),
        F.max("last_value").alias("last_value"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def watermark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the load log per stage."""
    return watermark_history_of(read_watermarks(spark, tables_dir))
