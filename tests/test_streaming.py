"""Streaming jobs over small landing folders built here; all lines are made up for the test."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from forecourt.operators.pipeline import run_incremental_load
from forecourt.operators.storage import Warehouse
from forecourt.schema import DROP_LINE_SCHEMA, SALES_SCHEMA
from forecourt.streaming import jobs

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name\r"
A = "BR000001,DLR0000001,Abc-M1,100,1,DT00010,10,1,2024,North,Oak Cars,Abc\r"
B = 'BR000002,DLR0000002,Abc-M2,200,2,DT00011,1,1,2024,South,"Elm, Pine",Abc\r'
BAD = "BR000003,DLR0000003,Abc-M3,N/A,1,DT00011,1,1,2024,East,Ash,Abc\r"


def land(spark, folder, files, first=0):
    """Write each landed file as its own Parquet file (in its own drop partition), oldest first."""
    for i, (name, landed_at, lines) in enumerate(files, start=first):
        rows = [(name, n, line, landed_at) for n, line in enumerate([HEADER] + lines, start=1)]
        spark.createDataFrame(rows, DROP_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/drop={i:03d}")


def test_ingest_reads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    t = dt.datetime(2024, 1, 20, 12)
    land(spark, f"{root}/landing", [("a.csv", t, [A, BAD]), ("b.csv", t, [B])])

    def run():
        q = jobs.ingest_drop_files(
            jobs.drop_line_stream(spark, f"{root}/landing"), f"{root}/bronze", f"{root}/q", f"{root}/ckpt"
        )
        q.awaitTermination()

    run()
    run()
    bronze = spark.read.parquet(f"{root}/bronze")
    assert sorted((r.file_name, r.line_no) for r in bronze.collect()) == [("a.csv", 2), ("b.csv", 2)]
    assert [r.DealerName for r in bronze.where("file_name = 'b.csv'").collect()] == ["Elm, Pine"]
    quarantine = spark.read.parquet(f"{root}/q").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in quarantine] == [("a.csv", 3, "bad_number")]
    # A file landing after the restart is picked up, once.
    land(spark, f"{root}/landing", [("c.csv", t, [A])], first=900)
    run()
    assert spark.read.parquet(f"{root}/bronze").count() == 3


def test_dedup_keeps_first_occurrence_and_counts(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    t1, t2 = dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 21)
    land(spark, f"{root}/landing", [("orig.csv", t1, [A, A, B]), ("orig_resent.csv", t2, [A, B])])

    def result():
        jobs.dedup_records(jobs.drop_line_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt").awaitTermination()
        passed_on = spark.read.parquet(f"{root}/out/records").collect()
        assert len({r.Branch_ID for r in passed_on}) == len(passed_on)  # each record once
        return {(r.file_name, r.line_no, r.Branch_ID, r.n_seen) for r in jobs.deduplicated_records(spark, f"{root}/out").collect()}

    assert result() == {("orig.csv", 2, "BR000001", 3), ("orig.csv", 4, "BR000002", 2)}
    land(spark, f"{root}/landing", [("more.csv", t2, [B, A.replace("BR000001", "BR000009")])], first=900)
    assert result() == {("orig.csv", 2, "BR000001", 3), ("orig.csv", 4, "BR000002", 3), ("more.csv", 3, "BR000009", 1)}


def test_late_records_go_to_quarantine(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    landed = dt.datetime(2024, 1, 25, 23, 0)
    on_time = "BR000001,DLR0000001,Abc-M1,100,1,DT00010,11,1,2024,North,Oak Cars,Abc"
    late = "BR000001,DLR0000001,Abc-M1,100,1,DT00010,10,1,2024,North,Oak Cars,Abc"
    no_date = "BR000001,DLR0000001,Abc-M1,100,1,DT00010,31,2,2024,North,Oak Cars,Abc"
    land(spark, f"{root}/landing", [("x.csv", landed, [on_time, late, no_date])])
    jobs.ingest_drop_files(
        jobs.drop_line_stream(spark, f"{root}/landing"), f"{root}/bronze", f"{root}/q", f"{root}/ckpt", 14, f"{root}/late"
    ).awaitTermination()
    rows = jobs.late_records(spark, f"{root}/late").collect()
    assert [(r.line_no, r.late_days, r.sale_date) for r in rows] == [(3, 15, dt.date(2024, 1, 10))]
    assert sorted(r.line_no for r in spark.read.parquet(f"{root}/bronze").collect()) == [2, 4]


def test_files_that_share_a_date_both_reach_the_fact(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    wh = Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])
    for i, branch in enumerate(("BR1", "BR2", "BR3")):
        row = (branch, "D1", "A-M1", 10 + i, 1, "DT00001" if i else "DT00002", 1, 1, 2020, "North", "Dealer", "A")
        spark.createDataFrame([row], SALES_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/drop={i}")
        jobs.upsert_gold_stream(jobs.staging_stream(spark, f"{root}/landing"), wh, f"{root}/ckpt").awaitTermination()
    assert sorted(r.Revenue for r in wh.read_gold("fact_sales").collect()) == [10, 11, 12]
    assert wh.read_layer("silver").count() == 3


def test_units_report_totals(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    base = ("BR1", "D1", "A-M1", 10, 2, "DT00001", 1, 1, 2020, "North", "Dealer", "A")
    rows1 = [base, base[:4] + (None,) + base[5:]]
    rows2 = [base[:8] + (2021,) + base[9:], base[:9] + (None,) + base[10:]]
    for i, rows in enumerate((rows1, rows2)):
        spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/drop={i}")
    jobs.units_report(jobs.staging_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = {(r.Year, r.BranchName): r.Total_Units_Sold for r in jobs.current_units_report(spark, f"{root}/out").collect()}
    assert got == {(2020, "North"): 2, (2021, "North"): 2, (2020, None): 2}


def test_stream_outputs_have_no_duplicate_batches(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    t = dt.datetime(2024, 1, 20, 12)
    land(spark, f"{root}/landing", [("a.csv", t, [A]), ("b.csv", t, [B])])
    for _ in range(3):
        jobs.ingest_drop_files(
            jobs.drop_line_stream(spark, f"{root}/landing"), f"{root}/bronze", f"{root}/q", f"{root}/ckpt"
        ).awaitTermination()
    counts = spark.read.parquet(f"{root}/bronze").groupBy("file_name", "line_no").count()
    assert counts.where(F.col("count") > 1).count() == 0


def test_two_streams_and_a_load_between_lose_nothing(spark):
    root = tempfile.mkdtemp(prefix="forecourt-stream-")
    wh = Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])

    def sale(branch, revenue, date="DT00001"):
        row = (branch, "D1", "A-M1", revenue, 1, date, 1, 1, 2020, "North", "Dealer", "A")
        return spark.createDataFrame([row], SALES_SCHEMA).coalesce(1)

    def run(name):
        jobs.upsert_gold_stream(jobs.staging_stream(spark, f"{root}/{name}"), wh, f"{root}/{name}-checkpoint").awaitTermination()

    sale("BR1", 1).write.parquet(f"{root}/one/drop=0")
    sale("BR2", 2, "DT00002").write.parquet(f"{root}/two/drop=0")
    run("one")
    run("two")
    run_incremental_load(wh, sale("BR3", 3, "DT00003"))
    # The first stream's last micro-batch is replayed, as after a stop before Spark recorded its end.
    for done in Path(f"{root}/one-checkpoint/commits").glob("*0*"):
        done.unlink()
    run("one")
    sale("BR4", 4, "DT00004").write.parquet(f"{root}/one/drop=1")
    run("one")
    run("two")
    assert sorted(r.Revenue for r in wh.read_gold("fact_sales").collect()) == [1, 2, 3, 4]
    assert sorted(r.Revenue for r in wh.read_layer("silver").collect()) == [1, 2, 3, 4]
