"""Fitted figures, sketches, clusters and forecasts, each against a brute-force answer."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from forecourt.functions.text import normal_form
from forecourt.plans import models
from forecourt.plans import sql as expected_sql
from forecourt.sources.tables import read_staging


@pytest.mark.parametrize("name", ["unit_price_fit", "revenue_outlier_flags"])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, name, data):
    tables_dir = request.getfixturevalue(data)
    assert_same(getattr(models, name)(spark, tables_dir), tables_dir, expected_sql.load(name))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_dealer_estimates_within_bounds(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, exact = duckdb_rows(
        tables_dir,
        "SELECT Branch_ID, Year, count(DISTINCT Dealer_ID), count(*) FROM car_sales_staging "
        "WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL AND Year IS NOT NULL GROUP BY 1, 2",
    )
    got = {(r.Branch_ID, r.Year): (r.dealers_est, r.n_sales) for r in models.approx_distinct_dealers_per_branch_year(spark, tables_dir).collect()}
    assert len(got) == len(exact)
    for b, y, d, n in exact:
        est, n_sales = got[(b, y)]
        assert n_sales == n
        assert abs(est - d) <= (2 if d < 40 else 0.05 * d)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, vals = duckdb_rows(
        tables_dir,
        "SELECT split_part(Model_ID, '-', 1), CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) FROM car_sales_staging "
        "WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold IS NOT NULL AND Units_Sold <> 0",
    )
    groups = defaultdict(list)
    for c, v in vals:
        groups[c].append(v)
    got = {r.model_category: r for r in models.approx_revenue_quantiles_by_category(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        values.sort()
        n = len(values)
        r = got[c]
        assert r.n_values == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_heavy_dealers_bounds(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, counts = duckdb_rows(
        tables_dir, "SELECT Dealer_ID, count(*) FROM car_sales_staging WHERE Dealer_ID IS NOT NULL GROUP BY 1"
    )
    n = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r.Dealer_ID: r.rows_est for r in models.approx_heavy_dealers(spark, tables_dir).collect()}
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
    for d, est in got.items():
        assert exact[d] >= 0.009 * n
        assert abs(est - exact[d]) <= 0.001 * n


def _clusters_brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_form = defaultdict(set)
    for dealer, name in pairs:
        form = normal_form(name)
        if form:
            by_form[form].add(dealer)
    for ids in by_form.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    members = defaultdict(list)
    for d in parent:
        members[find(d)].append(d)
    out = {}
    for ids in members.values():
        if len(ids) >= 2:
            cid = min(ids, key=lambda s: s.encode())
            for d in ids:
                out[d] = (cid, len(ids))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_dealer_clusters_match_union_find(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, pairs = duckdb_rows(
        tables_dir,
        "SELECT DISTINCT Dealer_ID, DealerName FROM car_sales_staging WHERE Dealer_ID IS NOT NULL AND DealerName IS NOT NULL",
    )
    want = _clusters_brute_force(pairs)
    got = {r.Dealer_ID: (r.cluster_id, r.cluster_size) for r in models.dealer_identity_clusters(spark, tables_dir).collect()}
    assert got == want


def _months(units):
    """Made-up sales: ``units`` of branch B, and one each month of branch Z until 2023-06."""
    rows = [("B", y, m, u) for (y, m), u in units.items()] + [("Z", 2023, m, 1) for m in range(1, 7)]
    return [dict(Branch_ID=b, Year=y, Month=m, Units_Sold=u) for b, y, m, u in rows]


def test_forecast_counts_missing_months_and_never_falls_below_zero(spark):
    schema = "Branch_ID string, Year int, Month int, Units_Sold long"
    for units in ({(2022, 11): 4, (2023, 1): 10, (2023, 4): 6}, {(2022, 1): 50}, {(2023, 6): 7}):
        got = models.forecast_units(spark.createDataFrame(_months(units), schema)).orderBy("horizon").collect()
        assert [(r.Year, r.Month, round(r.forecast_units, 6)) for r in got if r.Branch_ID == "Z"] == [(2023, m, 1) for m in (7, 8, 9)]
        first, last = min(y * 12 + m for y, m in units), 2023 * 12 + 6
        series = [units.get(((t - 1) // 12, (t - 1) % 12 + 1), 0) for t in range(first, last + 1)]
        slope, start = np.polyfit(range(len(series)), series, 1) if len(series) > 1 else (0, series[0])
        own = [r for r in got if r.Branch_ID == "B"]
        assert [r.forecast_units for r in own] == pytest.approx([max(0, start + slope * (len(series) - 1 + h)) for h in (1, 2, 3)], abs=1e-6)
        assert {r.n_months for r in own} == {len(series)}
    assert models.forecast_units(spark.createDataFrame([], schema)).count() == 0


def test_forecast_of_held_out_months(spark, sf001):
    """The trend beats forecasting nothing for the last three full months."""
    rows = read_staging(spark, sf001).withColumn("t", F.col("Year") * 12 + F.col("Month") - 1)
    last = rows.agg(F.max("t")).first()[0] - 1
    known = rows.where(F.col("t") <= last - 3)
    ahead = models.forecast_units(known).select("Branch_ID", (F.col("Year") * 12 + F.col("Month") - 1).alias("t"), "forecast_units")
    sold = rows.where(F.col("t").between(last - 2, last) & F.col("Branch_ID").isNotNull()).groupBy("Branch_ID", "t").agg(F.sum("Units_Sold").alias("units"))
    both = ahead.join(sold, ["Branch_ID", "t"], "left").fillna(0)
    error, nothing = both.agg(F.sum(F.abs(F.col("units") - F.col("forecast_units"))), F.sum("units")).first()
    assert error < nothing

