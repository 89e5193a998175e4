"""Repairs of the gold star: repeated members merged, late sales added, bronze replayed, stopped runs finished.

Each repair publishes the dimensions and the fact together, so a stop before
that leaves the old star in place and a rerun starts over from it. A repair is
refused if a load publishes meanwhile; run it again then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.operators.dimensions import incoming_members, new_members
from forecourt.operators.facts import batch_facts
from forecourt.operators.keys import assign_dense_keys, next_key
from forecourt.operators.pipeline import FACT_TABLE, load_gold, load_marks, write_silver_batch
from forecourt.operators.storage import Warehouse
from forecourt.operators.watermarks import BRONZE, GOLD, current_value, last_values
from forecourt.plans.drift import dated
from forecourt.plans.loads import open_warehouse, published_fact_with_ids
from forecourt.plans.pending import skipped_late_rows
from forecourt.plans.reports import silver
from forecourt.schema import DATE, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, SALES_COLUMNS, DimensionSpec, dimension_schema
from forecourt.sources.tables import read_bronze, read_staging


def surplus_keys(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys the dimension can do without: ``natural_key, old_key, new_key``.

    A natural key keeps the smallest key that is its alone; members without a
    natural key are replaced by NULL. Keys shared by different natural keys
    can't be told apart in the fact and stay.
    """
    nk = F.col(spec.natural_key)
    sound = (
        dim.groupBy(F.col(spec.surrogate_key).alias("old_key"))
        .agg(F.min(nk).alias("natural_key"), F.max(nk).alias("last"), F.count(nk).alias("named"), F.count("*").alias("n"))
        .where((F.col("named") == 0) | ((F.col("named") == F.col("n")) & (F.col("natural_key") == F.col("last"))))
        .select("natural_key", "old_key")
    )
    kept = sound.where(F.col("natural_key").isNotNull()).groupBy("natural_key").agg(F.min("old_key").alias("new_key"))
    return (
        sound.join(kept, "natural_key", "left")
        .where(F.col("new_key").isNull() | (F.col("new_key") != F.col("old_key")))
        .select("natural_key", "old_key", "new_key")
    )


def repair_star(wh: Warehouse) -> DataFrame:
    """Merge members that share a natural key, drop those without one, re-point the fact.

    Returns one row per removed key, with the number of facts that held it.
    """
    checkpoint_dir(wh.spark)
    star = wh.star()
    stored = wh.read_gold(FACT_TABLE, FACT_SCHEMA, star)
    dims = {s.name: wh.read_gold(s.table, dimension_schema(s), star).select(*s.columns) for s in DIMENSIONS}
    surplus = [surplus_keys(dims[s.name], s).select(F.lit(s.name).alias("dimension"), "*") for s in DIMENSIONS]
    removed = reduce(DataFrame.unionByName, surplus).checkpoint()

    keys = [F.struct(F.lit(s.name).alias("dimension"), F.col(s.surrogate_key).alias("old_key")) for s in DIMENSIONS]
    counts = stored.select(F.inline(F.array(*keys))).groupBy("dimension", "old_key").agg(F.count("*").alias("n_facts"))
    report = removed.join(counts, ["dimension", "old_key"], "left").select(
        "dimension", "natural_key", "old_key", "new_key", F.coalesce("n_facts", F.lit(0)).alias("n_facts")
    ).checkpoint()
    if report.isEmpty():
        return report

    tables = {}
    facts = stored.select(*FACT_COLUMNS)
    for s in DIMENSIONS:
        key = s.surrogate_key
        gone = removed.where(F.col("dimension") == s.name).select(F.col("old_key").alias(key), "new_key", F.lit(True).alias("gone"))
        tables[s.table] = wh.write_part(s.table, dims[s.name].join(gone, key, "left_anti").select(*s.columns))
        facts = facts.join(gone, key, "left").withColumn(key, F.when(F.col("gone"), F.col("new_key")).otherwise(F.col(key))).select(*FACT_COLUMNS)
    if not report.where("n_facts > 0").isEmpty():
        tables[FACT_TABLE] = wh.write_part(FACT_TABLE, facts, DATE.surrogate_key)
    wh.publish(tables, star.mark, star)
    return report


def gold_star_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the stored star, so that later merges find one member per ID; lists the removed keys."""
    return repair_star(open_warehouse(spark, tables_dir, "repair", dims=DIMENSIONS, fact=True))


def add_members(wh: Warehouse, rows: DataFrame, dims: dict[str, DataFrame]) -> dict[str, tuple]:
    """The dimensions with the members that ``rows`` name and they lack; what ``publish`` takes. Stored members stay as they are."""
    tables = {}
    for s in DIMENSIONS:
        stored = dims[s.name]
        fresh = new_members(incoming_members(rows, s), stored, s)
        keyed = assign_dense_keys(fresh, s.natural_key, next_key(stored, s.surrogate_key), s.surrogate_key)
        tables[s.table] = wh.write_part(s.table, stored.unionByName(keyed.select(*s.columns)))
    return tables


def backfill_late_sales(wh: Warehouse, staging: DataFrame) -> None:
    """Add the sales that the gold mark skipped and whose members gold lacks.

    Stored members and facts stay as they are: the late sales become a further
    part of the fact. Once their members are stored they are no longer
    looked for, so a second run adds nothing.
    """
    checkpoint_dir(wh.spark)
    star = wh.star()
    dims = {s.name: wh.read_gold(s.table, dimension_schema(s), star).select(*s.columns) for s in DIMENSIONS}
    late = skipped_late_rows(staging, last_values(wh.read_log()).get(GOLD), dims).drop("missing").checkpoint()
    if late.isEmpty():
        return
    tables = add_members(wh, late, dims)
    facts = batch_facts(late, {s.name: wh.read_parts(*tables[s.table]) for s in DIMENSIONS})
    schema, parts = star.tables.get(FACT_TABLE, (FACT_SCHEMA.json(), ()))
    tables[FACT_TABLE] = schema, (*parts, *wh.write_part(FACT_TABLE, facts.select(*FACT_COLUMNS), DATE.surrogate_key)[1])
    wh.publish(tables, star.mark, star)


def late_sales_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after the late sales that no load window picks up were added."""
    wh = open_warehouse(spark, tables_dir, "late-sales", dims=DIMENSIONS, fact=True)
    backfill_late_sales(wh, read_staging(spark, tables_dir))
    return wh.read_gold(FACT_TABLE, FACT_SCHEMA).select(*FACT_COLUMNS)


def replay_bronze(wh: Warehouse, bronze: DataFrame, upper: str | None) -> None:
    """Replace the facts of the dates that bronze holds, up to ``upper``, by facts made from bronze.

    Stored members and their keys stay; parts of the fact without these dates
    are listed again, not written. A second replay changes nothing.
    """
    checkpoint_dir(wh.spark)
    star = wh.star()
    covered = dated(bronze.agg(F.min("batch_id")).first()[0], upper)
    rows = silver(bronze.where(covered).select(*SALES_COLUMNS)).checkpoint()
    dims = {s.name: wh.read_gold(s.table, dimension_schema(s), star).select(*s.columns) for s in DIMENSIONS}
    tables = add_members(wh, rows, dims)

    key = DATE.surrogate_key
    days = dims[DATE.name].where(covered & F.col(key).isNotNull()).select(key).distinct().checkpoint()
    low, high = days.agg(F.min(key), F.max(key)).first()
    schema, parts = star.tables.get(FACT_TABLE, (FACT_SCHEMA.json(), ()))
    touched = tuple(p for p in parts if low is not None and p.touches(low, high))
    kept = wh.read_parts(schema, touched).select(*FACT_COLUMNS).join(days, key, "left_anti").select(*FACT_COLUMNS)
    facts = batch_facts(rows, {s.name: wh.read_parts(*tables[s.table]) for s in DIMENSIONS}).select(*FACT_COLUMNS)
    new = [part for df in (kept, facts) for part in wh.write_part(FACT_TABLE, df, key)[1]]
    tables[FACT_TABLE] = FACT_SCHEMA.json(), (*(p for p in parts if p not in touched), *new)
    wh.publish(tables, star.mark, star)


def fact_replay_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after replaying the dates that the stored bronze layer holds."""
    wh = open_warehouse(spark, tables_dir, "replay", dims=DIMENSIONS, fact=True)
    replay_bronze(wh, read_bronze(spark, tables_dir), last_values(wh.read_log()).get(GOLD))
    return wh.read_gold(FACT_TABLE, FACT_SCHEMA).select(*FACT_COLUMNS)


def finish_stopped_run(wh: Warehouse, bronze: DataFrame) -> None:
    """Take the batches that gold lacks from bronze to gold, without the source; then record bronze's mark for gold.

    After a stop at any write a rerun starts over from the published star, and
    a second recovery finds nothing to do.
    """
    marks = load_marks(wh)
    lower, upper = marks.get(GOLD), marks.get(BRONZE) or current_value(bronze)
    rows = bronze.where(dated(lower, upper)).select(*SALES_COLUMNS)
    if upper is not None and not rows.isEmpty():
        load_gold(wh, write_silver_batch(wh, rows, lower), upper)


def stopped_run_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact with natural IDs after finishing a load that stopped after bronze."""
    wh = open_warehouse(spark, tables_dir, "recovery", dims=DIMENSIONS, fact=True)
    finish_stopped_run(wh, read_bronze(spark, tables_dir))
    return published_fact_with_ids(wh)
