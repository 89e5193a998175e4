"""Learned figures and estimates over the staged sales.

Unit prices are least-squares slopes through the origin, computed from two
sums per model (so the fit is one aggregation). Sketch-based jobs answer
distinct counts, quantiles and heavy hitters in one pass with bounded error.
Dealer identity clusters are connected components over shared names, and the
forecast extends each branch's monthly trend line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import model_category, rev_per_unit
from forecourt.functions.text import normal_name
from forecourt.operators.components import connected_components
from forecourt.operators.sketches import approx_distinct, approx_quantiles
from forecourt.schema import SALES_COLUMNS
from forecourt.sources.tables import read_staging


def fit_unit_prices(rows: DataFrame) -> DataFrame:
    """Per model: the slope through the origin of revenue on units, and rows used.

    Sums are taken as 38-digit decimals, so they cannot overflow however many
    sales there are; the ratio is then taken in double precision.
    """
    used = rows.where(
        F.col("Model_ID").isNotNull()
        & F.col("Revenue").isNotNull()
        & F.col("Units_Sold").isNotNull()
        & (F.col("Units_Sold") >= 1)
    )
    ru = (F.col("Revenue").cast("decimal(38,0)") * F.col("Units_Sold").cast("decimal(38,0)")).cast("decimal(38,0)")
    uu = (F.col("Units_Sold").cast("decimal(38,0)") * F.col("Units_Sold").cast("decimal(38,0)")).cast("decimal(38,0)")
    sums = used.groupBy("Model_ID").agg(
        F.sum(ru).alias("sxy"), F.sum(uu).alias("sxx"), F.count(F.lit(1)).alias("n_rows")
    )
    return sums.select(
        "Model_ID",
        (F.col("sxy").cast("double") / F.col("sxx").cast("double")).alias("unit_price"),
        "n_rows",
    )


def unit_price_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's unit price learned as the least-squares slope of revenue on units."""
    return fit_unit_prices(read_staging(spark, tables_dir))


def revenue_outlier_flags(spark: SparkSession, tables_dir: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Sales whose revenue is more than ``high`` times, or under ``low`` times, the model's fitted price."""
    rows = read_staging(spark, tables_dir)
    prices = fit_unit_prices(rows).select("Model_ID", "unit_price")
    used = rows.where(
        F.col("Model_ID").isNotNull()
        & F.col("Revenue").isNotNull()
        & F.col("Units_Sold").isNotNull()
        & (F.col("Units_Sold") >= 1)
    )
    expected = F.col("unit_price") * F.col("Units_Sold").cast("double")
    # Sales only pass by a table of their models' prices; a sort would hold all sales of a frequent model in one task.
    scored = used.join(prices.hint("shuffle_hash"), "Model_ID").select(*SALES_COLUMNS, expected.alias("expected"))
    scored = scored.withColumn("ratio", F.try_divide(F.col("Revenue").cast("double"), F.col("expected")))
    return scored.where((F.col("ratio") > high) | (F.col("ratio") < low))


def cut_in_periods(values: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """Cut a series so that the squared distances from each period's mean, plus ``cost`` per period, are least.

    Returns each period's first and last place. Equal totals go to fewer periods.
    """
    values = values - values.mean()
    sums, squares = (np.r_[0.0, np.cumsum(v)] for v in (values, values**2))
    best, periods, start = np.zeros(len(sums)), np.zeros(len(sums), int), np.zeros(len(sums), int)
    for end in range(1, len(sums)):
        n = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / n, 0)
        total = best[:end] + spread + cost
        equal = np.flatnonzero(total <= total.min() + 1e-12)
        start[end] = equal[np.argmin(periods[equal])]
        best[end], periods[end] = total[start[end]], periods[start[end]] + 1
    cuts = []
    end = len(values)
    while end:
        cuts.append((int(start[end]), end - 1))
        end = start[end]
    return cuts[::-1]


def price_periods(rows: DataFrame, cost: float = 0.02) -> DataFrame:
    """Per model, the periods between changes of its monthly price.

    A month's price is the median revenue per unit of its sales; months without
    sales are skipped. Prices are compared by their logarithm, and a further
    period must save ``cost`` in squared distances.
    """

    def periods(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        logs = np.log(months["price"].to_numpy())
        cuts = cut_in_periods(logs, cost)
        return pd.DataFrame(
            {
                "Model_ID": months["Model_ID"].iloc[0],
                "first_month": [months["month"].iloc[a] for a, _ in cuts],
                "last_month": [months["month"].iloc[b] for _, b in cuts],
                "n_months": [b - a + 1 for a, b in cuts],
                "price": [float(np.exp(logs[a : b + 1].mean())) for a, b in cuts],
            }
        )

    used = rows.where(
        F.col("Model_ID").isNotNull() & (F.col("Revenue") > 0) & (F.col("Units_Sold") >= 1)
        & F.col("Year").between(1, 9999) & F.col("Month").between(1, 12)
    )
    month = F.make_date("Year", "Month", F.lit(1)).alias("month")
    monthly = used.groupBy("Model_ID", month).agg(F.median(rev_per_unit()).alias("price"))
    return monthly.groupBy("Model_ID").applyInPandas(periods, "Model_ID string, first_month date, last_month date, n_months int, price double")


def model_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a model's price changed, and its price between changes."""
    return price_periods(read_staging(spark, tables_dir))


def approx_distinct_dealers_per_branch_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dealers per (Branch_ID, Year) from HLL sketches; sales counted exactly."""
    return (
        read_staging(spark, tables_dir)
        .where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull() & F.col("Year").isNotNull())
        .groupBy("Branch_ID", "Year")
        .agg(approx_distinct("Dealer_ID").alias("dealers_est"), F.count(F.lit(1)).alias("n_sales"))
    )


def approx_revenue_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per unit per model category."""
    rows = read_staging(spark, tables_dir).select(
        model_category("Model_ID").alias("model_category"), rev_per_unit("Revenue", "Units_Sold").alias("rpu")
    )
    q = (
        rows.where(F.col("model_category").isNotNull() & F.col("rpu").isNotNull())
        .groupBy("model_category")
        .agg(F.count(F.lit(1)).alias("n_values"), approx_quantiles("rpu", [0.5, 0.9, 0.99]).alias("q"))
    )
    return q.select("model_category", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_dealers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Dealers behind at least ``share`` of all sales with a dealer, with their counts.

    Counting every dealer combines before the shuffle, so the counts are exact.
    """
    rows = read_staging(spark, tables_dir).where(F.col("Dealer_ID").isNotNull())
    least = share * rows.count()
    return rows.groupBy("Dealer_ID").agg(F.count("*").alias("rows_est")).where(F.col("rows_est") >= least)


def dealer_name_edges(rows: DataFrame) -> DataFrame:
    """Star edges linking every dealer ID to the smallest ID sharing a name's normal form.

    Rows are reduced to distinct (ID, name) pairs before the names are
    normalised, and each name links its IDs to one centre, never pairwise.
    """
    pairs = rows.where(F.col("Dealer_ID").isNotNull() & F.col("DealerName").isNotNull()).select(
        "Dealer_ID", "DealerName"
    ).distinct()
    forms = pairs.select("Dealer_ID", normal_name("DealerName").alias("form")).where(F.col("form") != "").distinct()
    centre = forms.groupBy("form").agg(F.min("Dealer_ID").alias("centre"))
    return forms.join(centre, "form").select(F.col("Dealer_ID").alias("a"), F.col("centre").alias("b"))


def dealer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer IDs linked through shared names, directly or in chains, with their cluster."""
    comps = connected_components(dealer_name_edges(read_staging(spark, tables_dir)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("node").alias("Dealer_ID"), F.col("component").alias("cluster_id"), "cluster_size")
    )


def forecast_units(rows: DataFrame, horizon: int = 3) -> DataFrame:
    """Units per branch in the ``horizon`` months after the newest month of all ``rows``.

    A branch's trend is the least-squares line of its units per month, from
    its first month to the newest one; months without sales count 0. A
    forecast is never below 0. A branch with one month stays at its units.
    """
    monthly = (
        rows.where(
            F.col("Branch_ID").isNotNull()
            & F.col("Year").isNotNull()
            & F.col("Month").between(1, 12)
            & F.col("Units_Sold").isNotNull()
        )
        .groupBy("Branch_ID", (F.col("Year") * 12 + F.col("Month") - 1).alias("t"))
        .agg(F.sum("Units_Sold").alias("units"))
    )
    newest = monthly.agg(F.max("t")).first()[0]
    sums = monthly.groupBy("Branch_ID").agg(
        F.min("t").alias("first"), F.sum("units").alias("y"), F.sum(F.col("t") * F.col("units")).alias("ty")
    )
    # Months count from 0 at the branch's first, so their sums need no rows for empty months.
    n = F.lit(newest) - F.col("first") + 1
    x, xx = n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    slope = F.coalesce(F.try_divide(n * (F.col("ty") - F.col("first") * F.col("y")) - x * F.col("y"), n * xx - x * x), F.lit(0.0))
    fit = sums.select("Branch_ID", n.cast("long").alias("n_months"), slope.alias("slope"), ((F.col("y") - slope * x) / n).alias("start"))
    t = F.lit(newest) + F.col("horizon")
    return fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).select(
        "Branch_ID",
        F.floor(t / 12).cast("int").alias("Year"),
        (t % 12 + 1).cast("int").alias("Month"),
        "horizon",
        F.greatest(F.col("start") + F.col("slope") * (F.col("n_months") - 1 + F.col("horizon")), F.lit(0.0)).alias("forecast_units"),
        "n_months",
    )


def monthly_units_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per branch in the three months after the newest one, from its monthly history."""
    return forecast_units(read_staging(spark, tables_dir))


def revenue_by_dealer_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per dealer identity cluster, counting linked IDs as one dealer.

    Dealer IDs outside any cluster of two or more stand for themselves.
    """
    sums = (
        read_staging(spark, tables_dir)
        .where(F.col("Dealer_ID").isNotNull())
        .groupBy("Dealer_ID")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("Revenue").alias("revenue"))
    )
    clusters = dealer_identity_clusters(spark, tables_dir).select("Dealer_ID", "cluster_id")
    return (
        sums.join(clusters, "Dealer_ID", "left")
        .groupBy(F.coalesce("cluster_id", "Dealer_ID").alias("cluster_id"))
        .agg(F.count("*").alias("n_dealer_ids"), F.sum("n_sales").alias("n_sales"), F.sum("revenue").alias("revenue"))
    )
