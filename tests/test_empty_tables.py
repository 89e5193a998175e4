"""Loads and reports over empty, missing and zero-sum tables built here; all rows are made up."""

import pytest

from forecourt.plans import loads, pending, reports
from forecourt.schema import DIMENSIONS, SALES_SCHEMA, WATERMARK_SCHEMA, dimension_schema

ROW = ("BR1", "D1", "A-M1", 0, 2, "DT00002", 1, 1, 2020, "North", "Dealer", "A")


@pytest.fixture()
def tables(spark, tmp_path):
    def build(staging, gold=True):
        spark.createDataFrame(staging, SALES_SCHEMA).write.parquet(f"{tmp_path}/car_sales_staging.parquet")
        spark.createDataFrame([], WATERMARK_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/load_watermarks.parquet")
        for spec in DIMENSIONS if gold else []:
            spark.createDataFrame([], dimension_schema(spec)).write.parquet(f"{tmp_path}/gold_dim_{spec.name}.parquet")
        return str(tmp_path)

    return build


def test_no_sales(spark, tables):
    folder = tables([])
    assert reports.silver_build(spark, folder).collect() == []
    assert loads.silver_incremental_batch(spark, folder).collect() == []
    assert pending.skipped_late_staging_rows(spark, folder).collect() == []
    assert reports.silver_build(spark, folder).columns[-1] == "RevPerUnit"


def test_first_load_creates_the_gold_tables(spark, tables):
    folder = tables([ROW], gold=False)
    assert [tuple(r) for r in loads.dim_branch_upsert(spark, folder).collect()] == [("BR1", "North", 1)]
    assert [tuple(r) for r in loads.fact_sales_upsert(spark, folder).collect()] == [(0, 2, 0.0, 1, 1, 1, 1)]
    assert [tuple(r) for r in loads.medallion_incremental_run(spark, folder).collect()] == [("BR1", "D1", "DT00002", "A-M1", 0, 2, 0.0)]


def test_shares_of_no_revenue(spark, tables):
    assert [tuple(r) for r in reports.branch_revenue_share(spark, tables([ROW])).collect()] == [("BR1", 0, None, 1)]
