"""Load jobs: bronze ingest, silver batches, dimension and fact upserts, the end-to-end run.

Each job adopts the given warehouse state (load log, stored gold tables) into
a fresh warehouse folder under the session's shared checkpoint folder, runs
its load there, and returns the table it produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.config import new_run_dir
from forecourt.functions.columns import rev_per_unit
from forecourt.operators.dimensions import incoming_members, upsert_dimension
from forecourt.operators.pipeline import (
    FACT_TABLE,
    attach_tables,
    full_refresh,
    ingest_bronze,
    load_gold,
    read_batch,
    run_incremental_load,
    write_silver_batch,
)
from forecourt.operators.storage import Warehouse
from forecourt.operators.watermarks import BRONZE, GOLD, LoadWindow, current_value, last_values, window_filter
from forecourt.plans.gold import fact_with_natural_keys
from forecourt.schema import (
    BRANCH,
    DATE,
    DEALER,
    DIMENSIONS,
    DIMENSIONS_BY_NAME,
    FACT_COLUMNS,
    FACT_SCHEMA,
    MODEL,
    SALES_COLUMNS,
    DimensionSpec,
    dimension_schema,
)
from forecourt.sources.tables import GOLD_FACT, read_staging, read_watermarks, table_path


def open_warehouse(
    spark: SparkSession, tables_dir: str, label: str, dims: list[DimensionSpec] | None = None, fact: bool = False
) -> Warehouse:
    """A fresh warehouse holding the given load log and (some of) the stored gold tables."""
    root = new_run_dir(spark, label)
    wh = Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])
    stored = {d.name: table_path(tables_dir, f"gold_dim_{d.name}") for d in (dims or [])}
    attach_tables(wh, read_watermarks(spark, tables_dir), stored, table_path(tables_dir, GOLD_FACT) if fact else None)
    return wh


def bronze_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy staging rows newer than the bronze mark into bronze as one batch, then record the mark."""
    wh = open_warehouse(spark, tables_dir, "bronze")
    window = ingest_bronze(wh, read_staging(spark, tables_dir))
    if window is None:
        return spark.createDataFrame([], read_staging(spark, tables_dir).schema.add("batch_id", T.StringType()))
    return read_batch(wh, "bronze", window.lower).select(*SALES_COLUMNS, F.col("batch_id").cast("string"))


def silver_incremental_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver for the new bronze batch only, replacing that batch's silver partition."""
    wh = open_warehouse(spark, tables_dir, "silver-batch")
    staging = read_staging(spark, tables_dir)
    window = LoadWindow(last_values(wh.read_log()).get(BRONZE), current_value(staging))
    rows = window_filter(staging, window)
    write_silver_batch(wh, rows, window.lower)
    return read_batch(wh, "silver", window.lower).select(
        *SALES_COLUMNS, "model_category", "RevPerUnit", F.col("batch_id").cast("string")
    )


def upsert_one_dimension(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    """SCD type 1 upsert of one stored dimension from the gold window."""
    wh = open_warehouse(spark, tables_dir, f"dim-{spec.name}", dims=[spec])
    staging = read_staging(spark, tables_dir)
    mark = last_values(wh.read_log()).get(GOLD)
    window = LoadWindow(mark, current_value(staging, above=mark))
    if not window.empty:
        rows = window_filter(staging, window)
        stored = wh.read_gold(spec.table, dimension_schema(spec)).select(*spec.columns)
        wh.publish_gold(spec.table, upsert_dimension(stored, incoming_members(rows, spec), spec), window.upper)
    return wh.read_gold(spec.table, dimension_schema(spec)).select(*spec.columns)


def dim_branch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch dimension after a type 1 upsert from the gold window."""
    return upsert_one_dimension(spark, tables_dir, BRANCH)


def dim_dealer_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer dimension after a type 1 upsert from the gold window."""
    return upsert_one_dimension(spark, tables_dir, DEALER)


def dim_model_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model dimension after a type 1 upsert from the gold window."""
    return upsert_one_dimension(spark, tables_dir, MODEL)


def dim_date_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension with the gold window's new date codes added."""
    return upsert_one_dimension(spark, tables_dir, DATE)


def fact_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after merging the gold window on its four keys (dimensions loaded first)."""
    wh = open_warehouse(spark, tables_dir, "fact", dims=DIMENSIONS, fact=True)
    staging = read_staging(spark, tables_dir)
    mark = last_values(wh.read_log()).get(GOLD)
    window = LoadWindow(mark, current_value(staging, above=mark))
    if not window.empty:
        load_gold(wh, window_filter(staging, window), window.upper)
    return wh.read_gold(FACT_TABLE, FACT_SCHEMA).select(*FACT_COLUMNS)


def published_fact_with_ids(wh: Warehouse) -> DataFrame:
    dims = {spec.name: wh.read_gold(spec.table, dimension_schema(spec)) for spec in DIMENSIONS}
    joined = fact_with_natural_keys(wh.read_gold(FACT_TABLE, FACT_SCHEMA), dims)
    return joined.select(
        "Branch_ID",
        "Dealer_ID",
        "Date_ID",
        "Model_ID",
        "Revenue",
        "Units_Sold",
        rev_per_unit("Revenue", "Units_Sold").alias("RevPerUnit"),
    )


def medallion_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end incremental load; returns the published fact with natural IDs."""
    wh = open_warehouse(spark, tables_dir, "medallion", dims=DIMENSIONS, fact=True)
    run_incremental_load(wh, read_staging(spark, tables_dir))
    return published_fact_with_ids(wh)


def gold_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star from every valid staging row with keys restarting at 1; returns the fact."""
    root = new_run_dir(spark, "refresh")
    wh = Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])
    full_refresh(wh, read_staging(spark, tables_dir))
    return wh.read_gold(FACT_TABLE).select(*FACT_COLUMNS)


def _table_changes(before: DataFrame, after: DataFrame, key: list[str], name: str) -> tuple:
    """(name, inserted, updated, deleted) between two versions, compared as multisets.

    Each row counts +1 in the new version and -1 in the old one. What is left
    of a key's rows on both sides are updates, the rest inserts or deletes.
    """
    sides = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    left = sides.groupBy(*after.columns).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    per_key = left.groupBy(*key).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("new"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("old")
    )
    both = (F.col("new") > 0) & (F.col("old") > 0)
    r = per_key.agg(
        F.sum(F.when(~both, F.col("new"))), F.sum(F.when(both, F.col("new"))), F.sum(F.when(~both, F.col("old")))
    ).first()
    return (name, *(int(x or 0) for x in r))


def incremental_rerun_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental load twice on unchanged inputs and count what the second run changed."""
    wh = open_warehouse(spark, tables_dir, "rerun", dims=DIMENSIONS, fact=True)
    staging = read_staging(spark, tables_dir)
    run_incremental_load(wh, staging)
    tables = [spec.table for spec in DIMENSIONS] + [FACT_TABLE]
    before = {t: wh.read_gold(t) for t in tables}
    bronze_before = wh.read_layer("bronze").count()
    run_incremental_load(wh, staging)
    bronze_after = wh.read_layer("bronze").count()
    if bronze_after != bronze_before:
        raise RuntimeError("the second run added rows to bronze")
    rows = []
    for t in tables:
        spec = DIMENSIONS_BY_NAME.get(t.removeprefix("dim_"))
        key = [spec.surrogate_key] if spec else list(FACT_COLUMNS[3:])
        rows.append(_table_changes(before[t], wh.read_gold(t), key, t))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("inserted", T.LongType()),
            T.StructField("updated", T.LongType()),
            T.StructField("deleted", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _totals(df: DataFrame) -> tuple[int, int, int]:
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("Revenue"), F.lit(0)).alias("rev"),
        F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("units"),
    ).first()
    return int(r["n"]), int(r["rev"]), int(r["units"])


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window totals next to what the incremental load added to the fact table."""
    wh = open_warehouse(spark, tables_dir, "reconcile", dims=DIMENSIONS, fact=True)
    staging = read_staging(spark, tables_dir)
    window = LoadWindow(last_values(wh.read_log()).get(GOLD), current_value(staging))
    w_rows, w_rev, w_units = _totals(window_filter(staging, window))
    f_rows0, f_rev0, f_units0 = _totals(wh.read_gold(FACT_TABLE))
    run_incremental_load(wh, staging)
    f_rows1, f_rev1, f_units1 = _totals(wh.read_gold(FACT_TABLE))
    schema = T.StructType(
        [
            T.StructField(n, T.LongType())
            for n in (
                "window_rows",
                "window_revenue",
                "window_units",
                "fact_rows_added",
                "fact_revenue_added",
                "fact_units_added",
            )
        ]
    )
    row = (w_rows, w_rev, w_units, f_rows1 - f_rows0, f_rev1 - f_rev0, f_units1 - f_units0)
    return spark.createDataFrame([row], schema)
