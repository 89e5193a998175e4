"""What the next gold load will see: its window and what the window holds.

The gold window is the staging rows with a valid ``Date_ID`` above the gold
mark and at most the newest valid ``Date_ID``. These jobs preview the load
(bounds, new members, keys it will assign, key lookup, ambiguous grains,
renames) and list the rows no window will ever pick up. The bounds are pushed
into the staging scan as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.config import new_run_dir
from forecourt.functions.columns import is_valid_date_id, latest_value
from forecourt.operators.dimensions import incoming_members, key_map, names_by_date, new_members
from forecourt.operators.facts import lookup_keys
from forecourt.operators.keys import assign_dense_keys, next_key
from forecourt.operators.storage import Warehouse
from forecourt.operators.watermarks import BRONZE, GOLD, LoadWindow, current_value, last_values, window_filter
from forecourt.plans.gold import grain_repeats
from forecourt.schema import BRANCH, DATE, DEALER, DIMENSIONS, FACT_KEYS, MODEL, SALES_COLUMNS
from forecourt.sources.tables import read_gold_dimension, read_staging, read_watermarks


def gold_window(spark: SparkSession, tables_dir: str) -> tuple[LoadWindow, DataFrame]:
    """The gold load window and its staging rows (repeats kept)."""
    staging = read_staging(spark, tables_dir)
    marks = last_values(read_watermarks(spark, tables_dir))
    window = LoadWindow(marks.get(GOLD), current_value(staging))
    return window, window_filter(staging, window)


def _dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {d.name: read_gold_dimension(spark, tables_dir, d.name) for d in DIMENSIONS}


def load_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and gold marks, the newest staging Date_ID and the pending window's size."""
    staging = read_staging(spark, tables_dir)
    marks = last_values(read_watermarks(spark, tables_dir))
    window = LoadWindow(marks.get(GOLD), current_value(staging))
    n = window_filter(staging.select("Date_ID"), window).count()
    schema = T.StructType(
        [
            T.StructField("bronze_last", T.StringType()),
            T.StructField("gold_last", T.StringType()),
            T.StructField("current_value", T.StringType()),
            T.StructField("window_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame([(marks.get(BRONZE), marks.get(GOLD), window.upper, n)], schema)


def staging_window_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the bronze load window, with the bounds applied at the scan."""
    staging = read_staging(spark, tables_dir)
    window = LoadWindow(last_values(read_watermarks(spark, tables_dir)).get(BRONZE), current_value(staging))
    return window_filter(staging, window).select(*SALES_COLUMNS)


def new_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys of the pending window that no stored member of their dimension has."""
    _, rows = gold_window(spark, tables_dir)
    dims = _dims(spark, tables_dir)
    out = None
    for spec in (BRANCH, DEALER, MODEL, DATE):
        keys = rows.select(spec.natural_key).where(F.col(spec.natural_key).isNotNull()).distinct()
        fresh = new_members(keys, dims[spec.name], spec).select(
            F.lit(spec.name).alias("dimension"), F.col(spec.natural_key).alias("natural_key")
        )
        out = fresh if out is None else out.unionByName(fresh)
    return out


def surrogate_key_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the next load gives its new members: above the stored maximum, dense, in ID order."""
    _, rows = gold_window(spark, tables_dir)
    dims = _dims(spark, tables_dir)
    out = None
    for spec in (BRANCH, DEALER, MODEL, DATE):
        keys = rows.select(spec.natural_key).where(F.col(spec.natural_key).isNotNull()).distinct()
        fresh = new_members(keys, dims[spec.name], spec)
        start = next_key(dims[spec.name], spec.surrogate_key)
        keyed = assign_dense_keys(fresh, spec.natural_key, start, "surrogate_key").select(
            F.lit(spec.name).alias("dimension"), F.col(spec.natural_key).alias("natural_key"), "surrogate_key"
        )
        out = keyed if out is None else out.unionByName(keyed)
    return out


def fact_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending window's sales with stored surrogate keys in place of natural IDs."""
    _, rows = gold_window(spark, tables_dir)
    keyed = lookup_keys(
        rows.select("Branch_ID", "Dealer_ID", "Date_ID", "Model_ID", "Revenue", "Units_Sold"),
        _dims(spark, tables_dir),
    )
    return keyed.select(
        "Branch_ID", "Dealer_ID", "Date_ID", "Model_ID", "Revenue", "Units_Sold", *[k for k in FACT_KEYS]
    )


def bucketed_dealer_key_lookup(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Every staged sale with its dealer's stored key, looked up in buckets as for a dimension too large to broadcast."""
    root = new_run_dir(spark, "bucketed")
    wh = Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])
    sales = read_staging(spark, tables_dir).select("Dealer_ID", "Date_ID", "Revenue", "Units_Sold")
    keys = key_map(read_gold_dimension(spark, tables_dir, DEALER.name), DEALER)
    sales = wh.write_bucketed("sales_by_dealer", sales, DEALER.natural_key, buckets)
    return lookup_keys(sales, {DEALER.name: wh.write_bucketed("dealer_keys", keys, DEALER.natural_key, buckets)}, [DEALER])


def fact_grain_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending sales sharing branch, dealer, date and model, which a four-key merge cannot tell apart."""
    _, rows = gold_window(spark, tables_dir)
    return grain_repeats(rows, ["Branch_ID", "Dealer_ID", "Date_ID", "Model_ID"], SALES_COLUMNS)


def _names_in_window(rows: DataFrame, id_col: str, name_col: str, dimension: str) -> DataFrame:
    pairs = names_by_date(rows.where(F.col(id_col).isNotNull()), id_col, name_col)
    return pairs.groupBy(id_col).agg(
        F.array_sort(F.collect_list(name_col)).alias("names"),
        latest_value(name_col).alias("chosen"),
    ).select(F.lit(dimension).alias("dimension"), F.col(id_col).alias("natural_key"), "names", "chosen")


def name_conflicts_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch and dealer IDs with two or more names in the pending window, and the name that wins.

    Rows are first reduced to distinct (ID, name) pairs, so the name list of
    an ID is gathered from its distinct spellings, not from its sales.
    """
    _, rows = gold_window(spark, tables_dir)
    both = _names_in_window(rows, "Branch_ID", "BranchName", "branch").unionByName(
        _names_in_window(rows, "Dealer_ID", "DealerName", "dealer")
    )
    return both.where(F.size("names") >= 2)


def rename_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored branch and dealer members whose name the next type 1 load overwrites."""
    _, rows = gold_window(spark, tables_dir)
    out = None
    for spec in (BRANCH, DEALER):
        incoming = incoming_members(rows, spec).select(
            F.col(spec.natural_key).alias("__nk"), F.col(spec.attribute).alias("new_name")
        )
        stored = read_gold_dimension(spark, tables_dir, spec.name)
        changed = stored.join(incoming, stored[spec.natural_key] == incoming["__nk"], "inner").where(
            ~stored[spec.attribute].eqNullSafe(F.col("new_name"))
        )
        part = changed.select(
            F.lit(spec.name).alias("dimension"),
            stored[spec.natural_key].alias("natural_key"),
            stored[spec.surrogate_key].alias("dim_key"),
            stored[spec.attribute].alias("old_name"),
            "new_name",
        )
        out = part if out is None else out.unionByName(part)
    return out


def skipped_late_rows(staging: DataFrame, gold_mark: str | None, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows at or below the gold mark naming a branch, dealer or model gold lacks."""
    if gold_mark is None:
        return staging.limit(0).withColumn("missing", F.array().cast("array<string>"))
    late = staging.where(is_valid_date_id("Date_ID") & (F.col("Date_ID") <= F.lit(gold_mark)))
    flagged = late
    for spec in (BRANCH, DEALER, MODEL):
        known = key_map(dims[spec.name], spec).select(
            F.col(spec.natural_key).alias(f"__{spec.name}"), F.lit(True).alias(f"__{spec.name}_known")
        )
        flagged = flagged.join(known, flagged[spec.natural_key] == known[f"__{spec.name}"], "left")
    missing = F.filter(
        F.array(
            *[
                F.when(F.col(spec.natural_key).isNotNull() & F.col(f"__{spec.name}_known").isNull(), F.lit(spec.name))
                for spec in (BRANCH, DEALER, MODEL)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*SALES_COLUMNS, missing.alias("missing")).where(F.size("missing") > 0)


def skipped_late_staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows no incremental window picks up although gold lacks one of their members.

    The rows are written to a quarantine folder for a backfill decision and
    returned from there.
    """
    from forecourt.config import new_run_dir
    from forecourt.operators.storage import Warehouse

    marks = last_values(read_watermarks(spark, tables_dir))
    rows = skipped_late_rows(read_staging(spark, tables_dir), marks.get(GOLD), _dims(spark, tables_dir))
    wh = Warehouse(spark, new_run_dir(spark, "backfill"))
    path = wh.write_quarantine("late_unknown_members", rows, marks.get(GOLD))
    return spark.read.schema(rows.schema).parquet(path).select(*SALES_COLUMNS, "missing")
