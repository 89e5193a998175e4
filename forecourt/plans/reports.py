"""Reports over the staged sales (every staging row is a raw sale).

Each job is one aggregation plan: Spark combines partial aggregates map-side
before the shuffle, so a branch, dealer or model holding a large share of the
rows costs no more than any other key. Windows run only over aggregated rows,
never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.functions.columns import model_category, rev_per_unit
from forecourt.operators.keys import assign_dense_keys
from forecourt.operators.storage import Warehouse
from forecourt.config import checkpoint_dir, new_run_dir
from forecourt.schema import SALES_COLUMNS
from forecourt.sources.tables import read_staging


def silver(rows: DataFrame) -> DataFrame:
    """The silver transform: the 12 raw columns, model_category and RevPerUnit.

    One row out per row in; nothing is cleaned, filtered or deduplicated.
    """
    return rows.select(
        *SALES_COLUMNS,
        model_category("Model_ID").alias("model_category"),
        rev_per_unit("Revenue", "Units_Sold").alias("RevPerUnit"),
    )


def units_by_year_branch_of(silver_rows: DataFrame) -> DataFrame:
    """Units per year and branch name, largest first within each year."""
    return (
        silver_rows.groupBy("Year", "BranchName")
        .agg(F.sum("Units_Sold").alias("Total_Units_Sold"))
        .orderBy(
            F.col("Year").asc_nulls_first(),
            F.col("Total_Units_Sold").desc_nulls_last(),
            F.col("BranchName").asc_nulls_first(),
        )
    )


def units_by_year_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total units per (Year, BranchName) from silver, ordered for reading.

    Groups by name, not ID, as the business report does; the order (year
    ascending, total descending, name ascending) is part of the result.
    """
    return units_by_year_branch_of(silver(read_staging(spark, tables_dir)))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from every staged sale and overwrite the silver folder with it."""
    wh = Warehouse(spark, new_run_dir(spark, "silver"))
    wh.overwrite_silver(silver(read_staging(spark, tables_dir)))
    return wh.read_layer("silver").select(*SALES_COLUMNS, "model_category", "RevPerUnit")


def revenue_by_branch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count, revenue and units per (Branch_ID, Year); NULL keys form groups."""
    return (
        read_staging(spark, tables_dir)
        .groupBy("Branch_ID", "Year")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Revenue").alias("revenue"),
            F.sum("Units_Sold").alias("units"),
        )
    )


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue and units per calendar month, with the change from the month before.

    The lag runs over the aggregated months only (one row per month present).
    """
    monthly = (
        read_staging(spark, tables_dir)
        .where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Year", "Month")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Revenue").alias("revenue"),
            F.sum("Units_Sold").alias("units"),
        )
    )
    w = Window.orderBy("Year", "Month")
    return monthly.withColumn("revenue_change", F.col("revenue") - F.lag("revenue").over(w))


def revenue_by_model_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per (model_category, Year) from silver."""
    return (
        silver(read_staging(spark, tables_dir))
        .groupBy("model_category", "Year")
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.sum("Revenue").alias("revenue"),
            F.sum("Units_Sold").alias("units"),
        )
    )


def top_dealers_per_branch(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each branch's ``k`` highest-revenue dealers.

    Revenue is first summed per (branch, dealer); the rank then runs over
    those pairs, and Spark's group-limit pushes ``rank_no <= k`` below the
    window's shuffle, so each task forwards at most ``k`` rows per branch.
    """
    pairs = (
        read_staging(spark, tables_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull())
        .groupBy("Branch_ID", "Dealer_ID")
        .agg(F.coalesce(F.sum("Revenue"), F.lit(0)).alias("revenue"))
    )
    w = Window.partitionBy("Branch_ID").orderBy(F.col("revenue").desc(), F.col("Dealer_ID").asc())
    return (
        pairs.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("Branch_ID", F.col("rank_no").cast("int"), "Dealer_ID", "revenue")
    )


def revenue_rollup_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per model with subtotals per category and a grand total (ROLLUP)."""
    rows = silver(read_staging(spark, tables_dir))
    rolled = rows.rollup("model_category", "Model_ID").agg(
        F.grouping_id().alias("__g"),
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("Revenue").alias("revenue"),
    )
    level = F.when(F.col("__g") == 0, 2).otherwise(1)
    groups = rolled.where("__g < 3").select(level.cast("int").alias("level"), "model_category", "Model_ID", "n_sales", "revenue")
    # A table without rows has a total too, which a rollup leaves out.
    none = F.lit(None).cast("string")
    total = groups.where("level = 1").agg(F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"), F.sum("revenue").alias("revenue"))
    return groups.unionByName(total.select(F.lit(0).alias("level"), none.alias("model_category"), none.alias("Model_ID"), "n_sales", "revenue"))


def dealers_per_branch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dealers and sales per (Branch_ID, Year)."""
    return (
        read_staging(spark, tables_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(F.countDistinct("Dealer_ID").alias("n_dealers"), F.count(F.lit(1)).alias("n_sales"))
    )


def new_dealers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealers counted by the month of their first sale."""
    first = (
        read_staging(spark, tables_dir)
        .where(F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .groupBy("Dealer_ID")
        .agg(F.min(F.struct("Year", "Month")).alias("f"))
    )
    return first.groupBy(F.col("f.Year").alias("Year"), F.col("f.Month").alias("Month")).agg(
        F.count(F.lit(1)).alias("n_new_dealers")
    )


def avg_price_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and average price per car for each model (units above 0)."""
    agg = (
        read_staging(spark, tables_dir)
        .where(
            F.col("Model_ID").isNotNull()
            & F.col("Revenue").isNotNull()
            & F.col("Units_Sold").isNotNull()
            & (F.col("Units_Sold") > 0)
        )
        .groupBy("Model_ID")
        .agg(F.sum("Units_Sold").alias("units"), F.sum("Revenue").alias("revenue"))
    )
    return agg.withColumn("avg_price", F.col("revenue").cast("double") / F.col("units").cast("double"))


def branch_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's revenue, share of the total and rank (revenue descending).

    The total is a scalar aggregate; the rank is a dense position in a global
    sort computed with range partitions, not a single-task window.
    """
    per_branch = (
        read_staging(spark, tables_dir)
        .where(F.col("Revenue").isNotNull())
        .groupBy("Branch_ID")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    checkpoint_dir(spark)
    per_branch = per_branch.checkpoint(eager=True)
    total = per_branch.agg(F.sum(F.col("revenue").cast("decimal(38,0)")).alias("t")).first()["t"]
    ranked = assign_dense_keys(
        per_branch,
        [F.col("revenue").desc_nulls_last(), F.col("Branch_ID").asc_nulls_last()],
        1,
        "rank_no",
    )
    share = F.try_divide(F.col("revenue").cast("double"), F.lit(None if total is None else float(total)).cast("double"))
    return ranked.select("Branch_ID", "revenue", share.alias("share"), F.col("rank_no").cast("int"))


def year_over_year_branch_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's units per year next to the year before, with the growth rate."""
    yearly = (
        read_staging(spark, tables_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull() & F.col("Units_Sold").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(F.sum("Units_Sold").alias("units"))
    )
    prev = yearly.select(
        F.col("Branch_ID").alias("__b"), (F.col("Year") + 1).alias("__y"), F.col("units").alias("prev_units")
    )
    joined = yearly.join(prev, (yearly["Branch_ID"] == prev["__b"]) & (yearly["Year"] == prev["__y"]), "left")
    growth = F.try_divide(
        (F.col("units") - F.col("prev_units")).cast("double"), F.col("prev_units").cast("double")
    )
    return joined.select("Branch_ID", "Year", "units", "prev_units", growth.alias("growth"))


def model_category_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model code with its category (prefix before the first hyphen) and row count."""
    return (
        read_staging(spark, tables_dir)
        .where(F.col("Model_ID").isNotNull())
        .groupBy("Model_ID")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("Model_ID", model_category("Model_ID").alias("model_category"), "n_rows")
    )
