"""Sources and sinks: CSV files read with the fixed schema, SQL on files, batch writes."""

import datetime as dt

from pyspark.sql import functions as F
from forecourt.operators.storage import Warehouse
from forecourt.schema import  SALES_SCHEMA
from forecourt.sources.tables import csv_scan, sql_on_files

# Made-up sales file: CRLF endings, a quoted comma, doubled quotes, NULL fields.
CSV_LINES = [
    "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name",
    'BR0002,DLR0002,Alp-M1,900,3,DT00001,30,12,2021,North Yard,"Oak, Elm Cars",Alpha',
    'BR0004,,Bet-M2,1000,4,DT00001,31,12,2021,South Yard,"Pine ""Best"" Cars",Beta',
    "BR0005,DLR0005,GAMMA7,,0,DT00002,1,1,2022,East,Ash,",
]


def test_csv_scan_quarantines_malformed_lines(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("\n".join(CSV_LINES[:2] + ["BR1,DLR1,Abc-M1,N/A,1,DT00001,1,1,2017,N,D,P"]) + "\n")
    df = csv_scan(spark, str(path), corrupt_column="_corrupt").cache()
    assert df.where(F.col("_corrupt").isNotNull()).count() == 1
    assert df.where(F.col("_corrupt").isNull()).count() == 1
    assert "_corrupt" not in SALES_SCHEMA.names


def test_sql_on_files_and_batch_overwrite(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), namespace="sources_test")
    rows = [("BR1", "D1", "A-M1", 10, 1, "DT00001", 1, 1, 2020, "N", "D", "A")]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    wh.write_batch("bronze", df, "DT00000")
    wh.write_batch("bronze", df, "DT00000")
    wh.write_batch("bronze", df, "DT00001")
    got = sql_on_files(spark, "SELECT batch_id, count(*) AS n FROM {files} GROUP BY batch_id", wh.bronze_path)
    assert sorted(map(tuple, got.collect())) == [("DT00000", 1), ("DT00001", 1)]


def test_failed_publish_leaves_previous_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), namespace="publish_test")
    good = spark.createDataFrame([(1, "a")], "k long, v string")
    wh.publish_gold("t", good, "DT00001")
    failing = good.select((F.col("k") / F.lit(0)).cast("int").alias("k"), F.raise_error(F.lit("stop")).alias("v"))
    try:
        wh.publish_gold("t", failing, "DT00002")
    except Exception:
        pass
    assert wh.current_version("t")[0] == "DT00001"
    assert [tuple(r) for r in wh.read_gold("t").collect()] == [(1, "a")]
    assert spark.table(wh.table_name("gold", "t")).count() == 1
