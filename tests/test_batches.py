"""Batches are written and read in steps whose cost doesn't grow faster than their rows."""

import datetime as dt

from forecourt.operators.storage import Warehouse
from forecourt.plans.gold import grain_repeats
from forecourt.plans.models import revenue_outlier_flags
from forecourt.plans.reports import silver
from forecourt.schema import SALES_SCHEMA
from forecourt.streaming import queries

SALE = ("BR000001", "DLR0000001", "Zor-M1", 100, 1, "DT00001", 1, 1, 2017, "A", "B", "Zorvik")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_batch_is_replaced_in_its_own_folder_even_by_no_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "batches")
    rows = spark.createDataFrame([SALE], SALES_SCHEMA)
    for batch in ("DT00001", None, "a/b: 100%"):
        wh.write_batch("bronze", rows, batch)
    wh.write_batch("bronze", rows.limit(0), "DT00001")
    assert {r["batch_id"] for r in wh.read_layer("bronze").collect()} == {None, "a/b: 100%"}


def test_a_full_refresh_leaves_no_earlier_silver_batch(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "refreshed")
    rows = silver(spark.createDataFrame([SALE], SALES_SCHEMA))
    wh.write_batch("silver", rows, "DT00001")
    wh.overwrite_silver(rows.union(rows))
    assert [r["batch_id"] for r in wh.read_layer("silver").collect()] == [None, None]


def test_backlog_takes_few_micro_batches(spark, tmp_path):
    share = queries._in_order(spark, spark.range(60), str(tmp_path / "landing"), ["id"], 1)
    files = len(list((tmp_path / "landing").glob("part-*")))
    assert files > 2 * queries.BACKLOG_BATCHES >= 2 * files / share


def test_sales_are_dealt_by_grain_before_they_are_counted(spark):
    rows = spark.createDataFrame([SALE, SALE], SALES_SCHEMA)
    found = grain_repeats(rows, ["Branch_ID", "Date_ID"], SALES_SCHEMA.names)
    assert plan(found).count("Exchange") == 1
    assert [(r["n_rows"], r["n_distinct_rows"], r["revenue"]) for r in found.collect()] == [(2, 1, 200)]


def test_sales_are_not_sorted_to_find_their_price(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan(revenue_outlier_flags(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
